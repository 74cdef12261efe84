"""PII test data from letter and form templates, with less common name and address formats.

All people, street addresses and postal codes are fictional.
"""

NAMES = {
    "en": [
        "Oluwaseun Adeyemi",
        "Priya Raghunathan",
        "Fiona MacAllister-Reed",
        "Bill Young",
        "J. R. Hartwell",
        "Grace Park",
        "Wei Zhang",
        "DeShawn Whitlock",
        "Rose Hill",
        "Martin St. Clair",
        "Marguerite Okonkwo",
        "Tobias Featherstone",
        "Ms. Halloran",
        "Siobhán Ní Riain",
        "Carl Green",
        "Anjali K. Deshmukh",
        "Dmitri Volkonsky Jr.",
        "Hannah van Rijn",
    ],
    "de": [
        "Hans-Jürgen Kowalczyk",
        "Ayşe Yıldırım",
        "Wolfgang Bauer",
        "Prof. Dr. Gudrun Eichenlaub",
        "Friedrich zu Hohenlinde",
        "Lieselotte Brandstätter",
        "Uwe Lang",
        "Anke von der Heide",
        "Torsten Wiedemann",
        "Annegret Schulze-Delmen",
        "Herr Özdemir",
        "Maximilian Graf",
        "Dr. Roswitha Hartung",
        "Björn Jung",
        "Waltraud Niedermeier",
        "Kai-Uwe Rehberg",
    ],
    "fr": [
        "Jean DUVAL",
        "Marie-Ange Le Guennec",
        "M. Lefrançois",
        "Youssef El Amrani",
        "Édouard de La Rochebrune",
        "Noémie Petit",
        "Thibault N'Diaye",
        "Gaëlle Kerbrat",
        "Mathilde Charbonneau",
        "Grégoire Saint-Amand",
        "Mme Benali",
        "Jean-Baptiste Clément",
        "Océane Le Floch",
        "Bastien du Plessis",
        "Léa Roche",
        "Hervé MARCHAND",
    ],
    "es": [
        "José Ortega y Robledo",
        "Mª Carmen Iturbe",
        "Íñigo Etxebarria",
        "D. Anselmo Quiroga",
        "María de los Ángeles Ruiz del Olmo",
        "Rocío Calle",
        "Nuria Puigdevall",
        "Ximena Ríos",
        "Begoña Urrutia Salas",
        "Ramón del Castillo",
        "Sra. Villalobos",
        "Asunción Ferrer",
        "Álvaro Núñez de Prado",
        "Iker Mendizábal",
        "Dolores Blanco",
        "Joaquín San Román",
    ],
}
NAME_SENTENCES = {
    "en": [
        "The contract was signed by {} last week.",
        "Please forward the invoice to {}.",
        "{} will chair the meeting.",
        "Our neighbour, {}, keeps bees.",
        "Kind regards,\n{}",
        "Patient {} was admitted on Tuesday.",
        "It is {}'s turn.",
        'The award goes to "{}" this year.',
        "Is {} coming?",
        "The report was reviewed by {} before release.",
        "According to {}, the roof leaks.",
        "{} joined the team in 2019.",
        "To: {}",
        "We owe {} forty pounds.",
        "A letter from {} arrived today.",
        "The tenant ({}) has paid.",
    ],
    "de": [
        "Der Vertrag wurde von {} unterschrieben.",
        "Bitte senden Sie die Rechnung an {}.",
        "{} leitet die Sitzung.",
        "Unsere Nachbarin {} hält Bienen.",
        "Mit freundlichen Grüßen\n{}",
        "Der Patient {} wurde am Dienstag aufgenommen.",
        "Gestern hat {} Kuchen gebacken.",
        "Kommt {} auch?",
        "Der Bericht stammt von {}.",
        "Laut {} ist das Dach undicht.",
        "{} arbeitet seit 2019 bei uns.",
        "An: {}",
        "Wir schulden {} vierzig Euro.",
        "Heute kam ein Brief von {} an.",
        "Der Mieter ({}) hat bezahlt.",
    ],
    "fr": [
        "Le contrat a été signé par {} la semaine dernière.",
        "Veuillez envoyer la facture à {}.",
        "{} présidera la réunion.",
        "Notre voisine, {}, élève des abeilles.",
        "Cordialement,\n{}",
        "Le dossier de {} est complet.",
        "Est-ce que {} vient ?",
        "Le rapport a été relu par {} avant sa sortie.",
        "D'après {}, le toit fuit.",
        "{} a rejoint l'équipe en 2019.",
        "À : {}",
        "Nous devons quarante euros à {}.",
        "Une lettre de {} est arrivée.",
        "Le locataire ({}) a payé.",
    ],
    "es": [
        "El contrato lo firmó {} la semana pasada.",
        "Envíe la factura a {}.",
        "{} presidirá la reunión.",
        "Nuestra vecina, {}, cría abejas.",
        "Atentamente,\n{}",
        "El expediente de {} está completo.",
        "¿Viene {} también?",
        "El informe fue revisado por {} antes de salir.",
        "Según {}, el techo gotea.",
        "{} se unió al equipo en 2019.",
        "Para: {}",
        "Le debemos cuarenta euros a {}.",
        "Hoy llegó una carta de {}.",
        "El inquilino ({}) ha pagado.",
    ],
}
ADDRESSES = {
    "en": [
        "1840 Larkspur Pkwy",
        "22 Wren Close, Upton, LS9 4QT",
        "905 N. Alder St., Apt 4B, Marlow, IL 60999",
        "PO Box 4417",
        "Flat 2, 18 Cobden Terrace",
        "77 Harbor Blvd, Suite 210",
        "3 St John's Road",
        "610 SW 5th Ave",
        "48 Heron Way",
        "2307 Maplewood Dr, Dunmore, PA 18999",
        "14 Old Kiln Lane",
        "88 E 42nd Street, Floor 9",
        "5 Queen's Crescent, Harwick HX2 9ZZ",
        "P.O. Box 88, Elko, NV 89999",
        "161 Foxglove Hill",
        "9020 Route 9",
        "42 Wattle St",
    ],
    "de": [
        "Am Weidenbach 14",
        "An der Alten Mühle 3, 54999 Kleinau",
        "Hauptstraße 12-14",
        "Lindenallee 8 b",
        "Postfach 10 22 33",
        "Platz der Einheit 1",
        "Berliner Str. 77, 10999 Berlin",
        "Im Winkel 5, 79999 Au",
        "Unter den Ulmen 21",
        "Goethestraße 104, 60999 Frankfurt am Main",
        "Konrad-Adenauer-Ring 17",
        "Auf dem Kamp 6",
        "Mühlenweg 2a",
        "Bahnhofplatz 1, 8999 Zürich",
        "Kleine Brüdergasse 9",
        "Rosenhof 11",
        "Zur Alten Brücke 40",
    ],
    "fr": [
        "25 rue du 8 Mai 1945",
        "4 allée des Tilleuls, 69999 Lyon Cedex 03",
        "18, quai de la Fosse",
        "9 av. Victor-Hugo",
        "112 bd Voltaire",
        "BP 204",
        "6 place du marché",
        "31 chemin des Vignes",
        "2 Rue de l'Église, 21999 Aubry",
        "57 avenue Jean Jaurès, 33999 Talmont",
        "3 ter rue des Lilas",
        "140 route de Grenoble",
        "8 cours Gambetta",
        "11 rue Saint-Honoré, bât. C",
        "26 villa des Roses",
        "1 place de la République",
        "74 boulevard du Général Leclerc",
    ],
    "es": [
        "Calle de Alcalá, 48, 3º B",
        "Paseo de la Castellana 200",
        "Plaza Mayor, s/n",
        "Av. Insurgentes Sur 1602",
        "Carrera 7 # 45-10",
        "Apartado de Correos 315",
        "Gran Vía 28, 28999 Madrid",
        "Ronda de Toledo 9",
        "Calle 5 de Mayo 23",
        "Calle Mayor, 15, 2º izquierda",
        "Avenida Diagonal 640",
        "C/ San Vicente, 82",
        "Camino de los Olivos 4, 41999 Utrera",
        "Rambla de Cataluña 33",
        "Calle Ortega y Gasset 20",
        "Urbanización El Pinar 7",
        "Plaza de España, 3",
    ],
}
ADDRESS_SENTENCES = {
    "en": [
        "She moved to {} in spring.",
        "Ship to: {}",
        "The keys are at {}; ring twice.",
        "The office at {} is closed.",
        "Address: {}",
        "Our old house ({}) was sold.",
    ],
    "de": [
        "Die neue Anschrift lautet {}.",
        "Lieferadresse: {}",
        "Der Schlüssel liegt bei uns, {}; bitte klingeln.",
        "Das Büro, {}, ist geschlossen.",
        "Adresse: {}",
        "Unser altes Haus ({}) ist verkauft.",
    ],
    "fr": [
        "Elle a déménagé au {} au printemps.",
        "Livraison : {}",
        "Les clés sont au {} ; sonnez deux fois.",
        "Le bureau du {} est fermé.",
        "Adresse : {}",
        "Notre ancienne maison ({}) est vendue.",
    ],
    "es": [
        "Se mudó a {} en primavera.",
        "Enviar a: {}",
        "Las llaves están en {}; llame dos veces.",
        "La oficina de {} está cerrada.",
        "Dirección: {}",
        "Nuestra casa ({}) se vendió.",
    ],
}

# Dates, headings and numbers whose formatting resembles names and addresses.
HARD_NEGATIVES = [
    "Im Jahr 1990 und Am Montag 14 Uhr. Im Kapitel 3 steht mehr. Am Ende 3 Punkte.",
    "Die Erklärung von Sicherheit und Ordnung gilt. Millionen von Menschen sahen zu.",
    "Blood pressure was BP 120/80 on 12-14 March. Take vitamin C. Then rest.",
    "We read about Quantum Mechanics and Information Technology. Visit NASA soon.",
    "A. Introduction\nB. Conclusions",
    "Le 8 Mai 1945 est une date. Il reste 12 places de parking.",
    "El 5 de Mayo 23 personas llegaron. Ver Educación Primaria y Sanidad.",
    "In 1990 Parliament passed 3 Acts. Row 4 and Room 12 are free. The score was Leeds 2-1.",
]
