"""PII test data for notices and registers: titles, surname-first, all caps, counties, rare streets.

All people, street addresses and postal codes are fictional.
"""

NAMES = {
    "en": [
        "Chukwuemeka Obi",
        "Holly Wood-Baines",
        "Rev. Alan Cross",
        "SMITH, John",
        "Kate Summers",
        "Nguyen Thi Lan",
        "Will Turner",
        "Prof. Ellen Church",
        'Robert "Bob" Tanner',
        "April Hendricks",
        "Sgt. Dale Mercer",
        "Leonard Price III",
        "Abimbola Oyelaran",
        "Heather Fields",
        "Capt. Owen Pryce",
        "O'BRIEN, Maureen",
        "Tyler Brooks",
        "Min-jun Seo",
        "June Castellano",
        "Dame Edith Harcourt",
        "Gregory P. Nash",
        "Sunita Rao",
        "Colin McAteer",
        "Lauren West",
    ],
    "de": [
        "Jörg Kühn",
        "Dipl.-Ing. Rainer Voß",
        "Sieglinde Freifrau von Aue",
        "Mehmet Çelik",
        "August Lehmann",
        "MÜLLER, Sabine",
        "Ute Berg",
        "Thorben Stein",
        "Frau Dr. med. Ilse Kranz",
        "Hannelore Groß",
        "Nils Ring",
        "Gerd Sommer",
        "Dörte Hansen",
        "Herrn Ulrich Frey",
        "Emre Aydın",
        "Gisela von Arnim",
        "KRAUSE, Bernd",
        "Heinz-Peter Wolff",
        "Svenja Kirchhoff",
        "Dr. jur. Volker Haas",
        "Renate Klein",
        "Matthias Brück",
        "Elke Winter",
        "Janina Wróbel",
    ],
    "fr": [
        "Yves Le Roux",
        "DUPONT Marie",
        "Me Odile Garnier",
        "Anne-Sophie de Villiers",
        "Loïc L'Hôte",
        "Fatou Diop",
        "Pr Didier Lemaire",
        "Agnès Blanc",
        "Rémi Delacour",
        "Cécile Van Damme",
        "Xavier d'Estaing",
        "Inès Ben Saïd",
        "Benoît Le Gall",
        "MOREAU Julien",
        "Solène Prigent",
        "Mamadou Traoré",
        "Mme veuve Rolland",
        "Charles-Henri de Broglie",
        "Aurore Lévêque",
        "Dr Pascal Noël",
        "Nadia Bouzid",
        "Gérard Fontaine",
        "Maud L'Hermite",
        "Thierry Da Silva",
    ],
    "es": [
        "Mercedes Sosa Vidal",
        "Don Eusebio Lara",
        "Lic. Arturo Peña",
        "Juan Carlos de la Cruz",
        "Itziar Goikoetxea",
        "GARCÍA LÓPEZ, Ana",
        "Montserrat Pla i Vidal",
        "Raúl Plaza",
        "Inés del Río",
        "Ing. Hugo Bravo",
        "Consuelo Iglesias",
        "Jesús Ángel Mora",
        "Amparo Gil Soler",
        "Doña Remedios Cano",
        "Xabier Arrieta",
        "Luz Marina Ospina",
        "RUIZ MOLINA, Pedro",
        "Gonzalo de la Vega",
        "Dra. Paloma Nieto",
        "Ángeles Campos",
        "Jordi Ferrer i Puig",
        "Ernesto Cárdenas",
        "Milagros Quispe",
        "Santiago Rey",
    ],
}
NAME_SENTENCES = {
    "en": [
        "Photo by {} for the archive.",
        "Interview with {}: part one",
        "Thanks again, {}!",
        "The late {} left no will.",
        "From: {} <mail withheld>",
        "Officers questioned {}, 43, on Friday.",
        "Both {} and the clerk were present.",
        "Attn: {}",
        "Edited by {} in the spring.",
        "A toast to {}, everyone!",
        "Cc: {}",
        "The jury believed {} after all.",
        "Her lawyer, {}, declined to comment.",
        "When {} left, it rained.",
        "Applicant: {}",
        "They blamed it on {}.",
    ],
    "de": [
        "Foto: {}",
        "Im Gespräch mit {} ging es um Geld.",
        "Vielen Dank, {}!",
        "Bürgermeister {} eröffnete das Fest.",
        "Von: {}",
        "Die Polizei befragte {} (43) am Freitag.",
        "Dann gab der Richter {} das Wort.",
        "z. Hd. {}",
        "Herausgegeben von {} im Frühjahr.",
        "Ein Hoch auf {}!",
        "Kopie: {}",
        "Das Gericht glaubte {} am Ende.",
        "Ihr Anwalt, {}, schwieg.",
        "Als {} ging, regnete es.",
        "Antragsteller: {}",
        "Trainer {} war zufrieden.",
    ],
    "fr": [
        "Photo : {}",
        "Entretien avec {} : première partie",
        "Merci encore, {} !",
        "Le maire {} a ouvert la fête.",
        "De : {}",
        "La police a interrogé {}, 43 ans, vendredi.",
        "Ni {} ni le greffier ne sont venus.",
        "À l'attention de {}",
        "Édité par {} au printemps.",
        "Bravo à {} !",
        "Copie : {}",
        "Le jury a cru {} finalement.",
        "Son avocat, {}, n'a rien dit.",
        "Quand {} est parti, il pleuvait.",
        "Demandeur : {}",
        "On compte sur {}.",
    ],
    "es": [
        "Foto: {}",
        "Entrevista con {}: primera parte",
        "¡Gracias de nuevo, {}!",
        "El alcalde {} abrió la fiesta.",
        "De: {}",
        "La policía interrogó a {}, de 43 años, el viernes.",
        "Confiamos en {} para esto.",
        "A la atención de {}",
        "Editado por {} en primavera.",
        "¡Un brindis por {}!",
        "Copia: {}",
        "El jurado creyó a {} al final.",
        "Su abogado, {}, no comentó nada.",
        "Cuando {} se fue, llovía.",
        "Solicitante: {}",
        "Contamos con {}.",
    ],
}
ADDRESSES = {
    "en": [
        "1600 Willow Creek Pl",
        "27 High St, Bexley, Kent DA5 9ZZ",
        "One Harbor Plaza",
        "4500 Martin Luther King Jr. Blvd",
        "12/48 Banksia Rd, Dubbo NSW 2999",
        "19 Tanners Row",
        "742 EVERGREEN TERRACE",
        "301 County Road 12",
        "8 Mill Walk, Leeds LS9 9ZZ",
        "55 W. 125th St.",
        "2200 Oak Ridge Loop, Austin, Texas 78999",
        "63 Abbey Place",
        "318 Cedar Hollow Rd",
        "9 Church Lane, Stoke, Surrey GU9 9ZZ",
        "1250 NE Juniper Ave, Unit 7",
        "45 Victoria Quay",
        "700 S MAIN ST",
        "21 Bramble Rise",
        "6 Regent Sq",
        "1402 Pine St, Boise, Idaho 83999",
        "3/17 Acacia Ave, Perth WA 6999",
        "890 Lakeshore Drive East",
        "14 The Green",
        "5100 State Highway 6",
    ],
    "de": [
        "Friedrich-Ebert-Str. 23",
        "Schillerplatz 4, D-70999 Stuttgart",
        "St.-Anna-Straße 9",
        "Mariahilfer Straße 88/12, 1999 Wien",
        "Am Sportplatz 2",
        "Kurfürstendamm 211",
        "Dr.-Otto-Nuschke-Straße 5",
        "Hohenzollernring 72",
        "Neuer Wall 50",
        "Bergstr.17",
        "Dorfstraße 3, 99999 Bad Berka",
        "In den Gärten 12 A",
        "Karl-Marx-Allee 90",
        "Ringstraße 4, A-4999 Linz",
        "Am Alten Hafen 7",
        "Theodor-Heuss-Platz 1a",
        "Waldstr. 8, 63999 Offenbach",
        "Prof.-Huber-Platz 2",
        "Große Bleichen 21",
        "An den Eichen 15",
        "Kaiserdamm 118",
        "Marktgasse 19, CH-3999 Bern",
        "Hinter der Kirche 2",
        "Von-der-Tann-Straße 6",
    ],
    "fr": [
        "15 rue du Faubourg-Saint-Antoine",
        "7, square des Peupliers",
        "22 RUE DE LA PAIX 75999 PARIS",
        "5 passage du Désir",
        "44 Grande Rue",
        "13 rue de la gare",
        "1200, boul. René-Lévesque Ouest",
        "Rue du Rhône 14, 1999 Genève",
        "9 rond-point des Arts",
        "36 avenue du Président-J.-F.-Kennedy",
        "2 résidence Les Pins",
        "17 rue Henri IV",
        "28 rue Saint-Denis",
        "4 impasse des Lauriers, 13999 Aix-en-Provence",
        "63 AVENUE FOCH",
        "10 passage Verdeau",
        "19 rue des écoles",
        "5 place Charles-de-Gaulle",
        "Avenue Louise 54, 1999 Bruxelles",
        "81 boulevard Louis XIV",
        "3 chemin du Moulin",
        "12 cité Bergère",
        "47 rue du Dr Roux",
        "7 lotissement Les Chênes",
    ],
    "es": [
        "Calle Alfonso XII, 34",
        "Avda. de América 12, 4º A",
        "C/Serrano 45",
        "Pº de Gracia 92",
        "Av. Corrientes 1234, piso 5",
        "Calle 72 No. 10-34",
        "Plaza del Dos de Mayo, 1",
        "Calle Real 8, bajo",
        "Blvd. Díaz Ordaz 140, Col. Centro",
        "Cuesta de San Vicente 26",
        "CALLE MAYOR 5",
        "Calzada de Tlalpan 3465",
        "Calle Goya 15, 3º dcha",
        "Avenida de la Constitución, 20",
        "Calle Felipe II, 6",
        "C/ Toledo, 41, 28999 Madrid",
        "Paseo Marítimo 112",
        "Carrera 15 No. 93-60",
        "Av. 9 de Julio 1020",
        "Plaza Nueva 2, ático",
        "Calle Hidalgo 45, Col. Juárez",
        "Jirón de la Unión 300",
        "AVENIDA DEL PUERTO 18",
        "Camino Viejo, 9",
    ],
}
ADDRESS_SENTENCES = {
    "en": [
        "Write to us at {} for details.",
        "{} is where she grew up.",
        "Registered office: {}",
        "Police were called to {} on Friday.",
        "The fire began at {} overnight.",
        "Billing: {}",
        "He rents a room at {}, near the river.",
        "Return to {} if undelivered.",
    ],
    "de": [
        "Schreiben Sie an {} oder rufen Sie an.",
        "{} war ihr Elternhaus.",
        "Sitz: {}",
        "Die Polizei fuhr zur Adresse {} und wartete.",
        "Es brannte nachts, {}, im Keller.",
        "Rechnungsadresse: {}",
        "Er wohnt jetzt {}, nah am Fluss.",
        "Falls unzustellbar, zurück an {}.",
    ],
    "fr": [
        "Écrivez-nous au {} pour en savoir plus.",
        "{} fut sa maison.",
        "Siège social : {}",
        "La police est venue au {} vendredi.",
        "Le feu a pris au {} cette nuit.",
        "Facturation : {}",
        "Il loue une chambre au {}, près du fleuve.",
        "À retourner au {} si besoin.",
    ],
    "es": [
        "Escríbanos a {} para saber más.",
        "{} fue su casa.",
        "Domicilio social: {}",
        "La policía acudió a {} el viernes.",
        "El incendio empezó en {} de noche.",
        "Facturación: {}",
        "Alquila un cuarto en {}, junto al río.",
        "Devolver a {} si no se entrega.",
    ],
}

# Companies, places, titles of works and greetings that are capitalised like person names.
HARD_NEGATIVES = [
    "They flew Air France to Hong Kong.",
    "We drove from San Francisco to Las Vegas.",
    "Shares of Goldman Sachs fell.",
    "He studied Machine Learning last term.",
    "It premiered on Prime Video in South Africa.",
    "Real Madrid beat Manchester United.",
    "Open Microsoft Word and click Save As.",
    "The war ended in Sri Lanka.",
    "Read our Privacy Policy first.",
    "She loves Star Wars.",
    "Er arbeitet bei Siemens Energy in Bad Homburg.",
    "Wir kaufen Rote Bete und Grüne Bohnen.",
    "Sie fuhr nach Sankt Gallen.",
    "Es gelten unsere Allgemeinen Geschäftsbedingungen.",
    "Viele Kinder essen Kindern Süßigkeiten weg.",
    "Il travaille chez Crédit Agricole.",
    "Elle visite Notre Dame et Le Havre.",
    "Nous partons pour Saint Malo.",
    "Viajó a Buenos Aires y Costa Rica.",
    "Trabaja para Telefónica Móviles.",
    "Nació cerca de Santa Cruz.",
    "Feliz Año Nuevo a todos.",
    "Prices rose across Saudi Arabia and North Korea.",
    "She joined Acme Software GmbH.",
    "They moved from Kuala Lumpur to Abu Dhabi.",
    "British Airways cancelled it.",
    "He teaches Computer Science here.",
    "We toured New Zealand and South Korea.",
    "Install Google Chrome first.",
    "Accept the Terms Of Use.",
    "She watched Breaking Bad twice.",
    "Wells Fargo raised rates.",
    "Er fliegt mit Turkish Airlines nach Tel Aviv.",
    "Sie wohnt bei Bad Tölz.",
    "Borussia Dortmund gewann.",
    "Frohe Weihnachten allerseits.",
    "Oft kaufen Eltern Spielzeug.",
    "Il écoute Radio France.",
    "Elle travaille chez Dassault Aviation.",
    "Direction La Rochelle demain.",
    "Joyeux Noël à tous.",
    "Vive entre Puerto Rico y San Diego.",
    "Compró acciones de Mercado Libre.",
    "Llegó a Santo Domingo ayer.",
]
