"""Built-in gazetteers of lowercase English, German, French and Spanish words, in that order.

These are defaults. :func:`kithnet.llm.gazetteers.load_gazetteers` extends them with tables of
any size.
"""

_MAIL_CUES = (
    "contact email mail reach write kontakt schreiben courriel écrire correo escribe"
)
_PHONE_CUES = """
    call cell contact fax mobile phone tel telephone anrufen handy rufnummer telefon appelez
    portable tél téléphone celular llama llame móvil teléfono
"""
_NUMBER_CUES = """
    account card iban mastercard passport security ssn visa ausweis karte konto steuernummer carte
    compte passeport sécurité cuenta dni pasaporte tarjeta
"""
_HOST_CUES = (
    "address client host ip server adresse rechner hôte serveur dirección servidor"
)

_WORDS_BY_CATEGORY = {
    # Common personal names, followed by a few from other languages.
    "given_name": """
        alice amanda amy andrew anne anthony barbara betty bob brian charles chris christopher
        daniel david edward elizabeth emily emma george helen henry jack james jane jennifer
        jessica john joseph karen kevin laura linda lisa margaret mark mary matthew michael nancy
        oliver olivia patricia paul peter rachel richard robert sarah steven susan thomas william
        andrea andreas anja anna birgit dieter felix frank greta hans heike jan johann jonas julia
        jürgen karl katharina klaus lena lukas markus monika petra sabine stefan ursula uwe wolfgang
        alain amélie antoine camille catherine chloé claire émile étienne françois isabelle jacques
        jean julie louis luc manon marie michel nathalie nicolas philippe pierre sophie sylvie
        alejandro ana antonio asunción carlos carmen concepción diego elena encarnación francisco
        isabel javier jorge jose josé juan lucía luis manuel maria maría marta miguel pablo pedro
        pilar rosa sofía trinidad
        ahmed aisha ali fatima giulia hiroshi ivan marco mohammed olga omar priya raj wei yuki
    """,
    "surname": """
        adams allen anderson baker brown campbell clark davies davis doe evans harris jackson
        johnson jones lewis miller mitchell moore murphy roberts robinson smith taylor thompson
        walker williams wilson wright
        bauer becker braun fischer hoffmann koch krüger meyer müller neumann richter schäfer
        schmidt schmitz schneider schröder schulz wagner weber zimmermann
        bernard bertrand dubois dupont durand fournier girard lambert laurent lefebvre leroy martin
        mercier moreau morel rousseau roux
        álvarez díaz fernandez fernández garcia garcía gómez gonzalez gonzález hernández jiménez
        lopez lópez martinez martínez moreno muñoz pérez rodriguez rodríguez romero ruiz sánchez
        chen ivanov khan kim kowalski kumar lee nguyen patel rossi sato silva singh tanaka wang
    """,
    # Street types, and suffixes of German street names and of the landmarks they are named after.
    "street": """
        alley ave avenue blvd boulevard broadway circle close court crescent ct drive gardens grove
        highway hwy lane ln mews parade parkway pkwy rd road square st street terrace trail way
        allee chaussee damm gasse markt pfad platz promenade ring steig str strasse straße ufer weg
        allée av bd chemin cours esplanade faubourg impasse place quai route rue sentier
        avda avenida bulevar calle callejón camino carrer carrera carretera ctra glorieta pasaje
        paseo plaza pza rambla ronda travesía urbanización vía
    """,
    # Ambiguous words that indicate a street only directly before or after the street name.
    "street_head": """
        boul cité clos domaine hameau lotissement montée parvis passage résidence rond ruelle
        traverse villa voie
        alameda bajada calzada costanilla cra cuesta jirón plazuela polígono pº privada senda subida
    """,
    "street_tail": """
        approach bend brae chase cir common cove croft crossing dale green heights hill hollow
        landing loop meadow park pass path pike pl place point quay ridge rise row run sq turnpike
        vale view walk wharf wynd yard
    """,
    "street_ending": """
        allee chaussee damm gasse graben markt pfad platz promenade steig str strasse straße ufer
        weg
    """,
    "landmark_ending": """
        acker anger bach berg birken brücke brunnen buchen burg busch deich eiche eichen feld garten
        gärten grund hafen hain hang heide hof höhe kai kamp kirche linde linden mauer mühle park
        ring schloss see tal teich tor turm ulmen wald wall wiese wiesen winkel zeile
    """,
    # Words in the names of organisations, places, works and dates.
    "public": """
        academy agency airport america angeles apache association bank center centre church city
        college commission committee commons company copyright corp corporation council county
        creative department europe european federal foundation general group hospital hotel inc
        institute international island kingdom lake library licence license ltd ministry museum
        national nations ocean office open party project public republic reserved rights river
        school service society software source states station system union united university
        version world york
        january february march april june july august september october november december
        monday tuesday wednesday thursday friday saturday sunday
        amt bahn bundesrepublik deutsche deutschland europäische gesellschaft kirche lizenz
        ministerium nationen staaten stadt stiftung universität verein vereinigte vereinten
        assemblée banque conseil école européenne française ministère musée nationale république
        société unies université ville
        ayuntamiento banco ciudad españa estados europea fundación ministerio museo nacional
        naciones república unidas unidos unión universidad
    """,
    # Industries and academic fields.
    "trade": """
        air airlines airways aviation capital computer consulting data design digital electric
        energy films finance financial foods games global health holdings industries insurance
        journal labs magazine media motors music network networks news partners policy press radio
        records research science sciences services solutions sports studio studios systems
        technologies telecom times travel video
        energie gmbh technik verlag versicherung werke zeitung
        assurances crédit éditions énergie groupe presse
        aerolíneas ediciones editorial energía grupo seguros
    """,
    # Place name prefixes, and words in the names of countries and large cities.
    "place_head": """
        cape central east eastern fort lower middle mount north northern port saint south southern
        upper west western bad sankt mont nouvelle sainte costa isla nueva nuevo puerto san santa
        santo são
    """,
    "place": """
        africa arabia asia australia brazil britain canada china england germany india ireland italy
        japan korea lanka mexico russia scotland spain zealand
        aviv chicago delhi dhabi dubai kong london lumpur manchester moscow tokyo toronto
        bayern berlin bremen dortmund dresden frankfurt hamburg köln leipzig münchen österreich
        schweiz stuttgart wien zürich
        afrique belgique bordeaux bruxelles france genève marseille montréal paris québec suisse
        aires argentina barcelona bogotá chile colombia janeiro madrid méxico perú sevilla
    """,
    # Common words that are capitalized only at the start of a sentence or heading.
    "common": """
        about after all also although an and another any are as ask at because before best big both
        but by can could did do does during each every first for from good great had has have he
        her here his how however i if in is it its last later let little long many maybe meanwhile
        more most much my never new next no not now of often old on once one only or other our over
        people perhaps please recently see send she should since small so some still such tell than
        that the their then there these they things this those time to today tomorrow two under
        unfortunately until visit was we well were what when where whether which while who why with
        without words work would year yes yesterday yet you your
        aber alle als am auch auf aus bei bitte da danach dann das dass dem den denn der des die
        diese doch dort du ein eine er es für gestern große hat heute hier ich ihr ihre im ist
        jetzt laut leider mein meine mit morgen nach neue nicht noch nun ob oder ohne sehr sein
        seine seit sie später über um und unser unsere unter vom vor wann warum weil wenn wer wie
        wir wo zu zum zur
        à alors après au aujourd avant avec ce cependant ces cette chez comme dans demain depuis
        donc elle en ensuite est et hier il ils je le les lorsque mais merci mon ni nous ou par pas
        pour pourquoi puis quand que qui sans selon si sur tout un une voici votre vous
        ahora al aunque ayer como con cuando desde después donde el él ella entonces entre esta
        este gracias hasta hoy la las los luego mañana mi mientras para pero por porque según sin
        sobre su también todos una y yo
    """,
    "greeting": """
        happy merry welcome frohe fröhliche guten herzlichen viele bonne joyeuses joyeux
        buenas buenos felices feliz
    """,
    # Suffixes of long abstract nouns and adjectives, which are rare in names.
    "common_ending": """
        ical ics ing ities ity ment ments ness ology sion sions tion tions
        heit heiten ionen ische ischen ismus ität keit keiten liche lichen schaft ung ungen
        ique iques isme ité ités
        ción ciones dad dades ismo miento
    """,
    # Words that precede the names of things or places, but not of people.
    "article": """
        across in its near our the this throughout
        am das dem den der des die ein eine einem einen einer im ins vom zum zur
        au aux ce cette dans du en la le les un une
        al del el este esta las los una
    """,
    # Travel, study and purchase cues, and the words that introduce a person in such phrases.
    "thing_cue": """
        bought download drove flew flies flight fly install installed shares studied studies toured
        traveled travelled fliegt flog flug fuhr kaufen kaufte reist reiste studiert
        acheté actions étudie partons vol voyage acciones compró estudia viaja viajó vuelo
    """,
    "companion": "and by for with für mit und von avec et par con para por y",
    # Words that follow a person's name.
    "speech": """
        added agreed answered arrived asked called explained lives replied said says signed told
        works wrote
        antwortete arbeitet erklärte fragte kam meinte rief sagt sagte schrieb wohnt
        appelé déclaré demandé dit écrit explique habite répondu signé travaille
        dice dijo escribió explicó firmó llamó llegó preguntó respondió trabaja vive
    """,
    "mail_domain": "com de edu es fr gmail gov hotmail mail net org outlook uk yahoo",
    # Context cues for each PII type, and cues that indicate non-PII.
    "email_cue": _MAIL_CUES,
    "spelled_email_cue": _MAIL_CUES,
    "ip_cue": _HOST_CUES,
    "ipv6_cue": _HOST_CUES,
    "card_cue": _NUMBER_CUES,
    "iban_cue": _NUMBER_CUES,
    "id_number_cue": _NUMBER_CUES,
    "phone_cue": _PHONE_CUES,
    "local_phone_cue": _PHONE_CUES,
    "secret_cue": """
        apikey auth bearer key passwd password pwd secret token kennwort passwort schlüssel clé
        jeton passe clave contraseña
    """,
    "name_cue": """
        asked author brother by call called colleague contact customer daughter dear friend hello
        husband invited married meet met name named neighbour patient regards saw signed sincerely
        sister thank thanks told wife
        autor freund freundin grüße hallo heiße heißt kollege kollegin kunde kundin liebe lieber
        patientin traf treffe
        ami amie appelle auteur bonjour cher chère collègue contacter contactez cordialement nom
        rencontré signé
        amiga amigo atentamente cliente conocí estimada estimado firmado hola llama llamo nombre
        paciente querida querido
    """,
    "address_cue": """
        address deliver live lives moved resides ship adresse anschrift liefern sitz wohne wohnhaft
        wohnt demeure domicile habite livrer siège dirección domicilio enviar reside vive vivo
    """,
    "harmless_cue": """
        build chapter checksum commit copyright doi http https invoice isbn license licensed order
        page release sha version kapitel rechnung seite chapitre facture capítulo factura página
    """,
}

DEFAULT_WORD_LISTS = {
    name: frozenset(words.split()) for name, words in _WORDS_BY_CATEGORY.items()
}
