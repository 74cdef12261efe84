"""PII test sentences in four languages. All names and addresses are fictional."""

from __future__ import annotations

from itertools import product

# The first two names per language are in the built-in gazetteers; no token of the others is.
_NAMES = {
    "en": [
        "Mary Johnson",
        "Dr. Peter Walker",
        "Thaddeus Quillfeather",
        "Ottoline J. O'Harrow",
    ],
    "de": [
        "Klaus Müller",
        "Frau Wagner",
        "Irmtraud Obermoosbach",
        "Eberwin von Tannrode",
    ],
    "fr": ["Claire Dubois", "Jean-Luc Moreau", "Aurélien Vauclerc", "Maëlys d'Orvanne"],
    "es": [
        "María García",
        "Juan Pérez López",
        "Eustaquio Valdecierzo",
        "Ainara de la Peñalta",
    ],
}
_NAME_SENTENCES = {
    "en": [
        "I met {} at noon.",
        "The parcel went to {}, as agreed.",
        "{} said that it was late.",
        "Yesterday {} won the prize.",
        "Author: {}",
    ],
    "de": [
        "Ich habe {} am Mittag getroffen.",
        "Das Paket ging gestern an {}.",
        "{} sagte, es sei spät.",
        "Den Preis gewann {} schon zweimal.",
        "Wir sprachen lange mit {} darüber.",
    ],
    "fr": [
        "J'ai rencontré {} à midi.",
        "Le colis est pour {}, comme prévu.",
        "{} a dit qu'il était tard.",
        "Hier {} a gagné le prix.",
        "Nous avons parlé à {} hier.",
    ],
    "es": [
        "Conocí a {} al mediodía.",
        "El paquete es para {}, como se acordó.",
        "{} dijo que era tarde.",
        "Ayer {} ganó el premio.",
        "Hablamos con {} sobre eso.",
    ],
}
_ADDRESSES = {
    "en": [
        "12 Nowhere Street",
        "4821 West Quince Avenue, Fenwick, OH 40000",
        "7B Thistledown Road",
        "350 9th Avenue",
    ],
    "de": [
        "Quittenstraße 12",
        "Alte Moosbacher Straße 7a, 01234 Tannrode",
        "Irmtraud-Moos-Weg 3",
        "Zaunkönigstr. 45",
    ],
    "fr": [
        "12 rue des Coings",
        "7 bis, avenue de la Vauclerc, 75999 Orvanne",
        "148 boulevard Saint-Aurèle",
        "3 impasse de l'Orvet",
    ],
    "es": [
        "Calle Membrillo 12",
        "Avenida de la Peñalta, 7, 28999 Valdecierzo",
        "calle del Cierzo nº 30",
        "C/ Ainara 5",
    ],
}
_ADDRESS_SENTENCES = {
    "en": ["They live at {} now.", "Bring it to {}, please.", "{}"],
    "de": ["Sie wohnen in der {} im Hinterhaus.", "Bitte an {} schicken.", "{}"],
    "fr": ["Ils habitent au {} depuis mai.", "Rendez-vous au {}.", "{}"],
    "es": ["Viven en la {} desde mayo.", "Llévalo a {}, por favor.", "{}"],
}

PII_FREE_TEXTS = [
    "The United Nations met in New York on Monday. Many Thanks For Nothing was the headline.",
    "She studied at the Open University and read chapter 12 Basic Methods at 12:30:45.",
    "Version 2 Release Notes list 15 known bugs. See Figure 3 and Table 12, then call std::abs.",
    "Die Deutsche Bahn fährt seit 1994 durch das Rheinische Schiefergebirge. Siehe Seite 12.",
    "Der Lehrer gab dem Kind Bücher. Im Jahr 2020 kamen 300 Gäste.",
    "Le Conseil National siège à Paris depuis 1958. Voir la Tour Eiffel et l'article 12.",
    "La Unión Europea tiene 27 Estados. El Museo Nacional abre en Semana Santa.",
]


def make_pii_examples(kind: str, lang: str) -> list[tuple[str, int, int]]:
    """Return all ``name`` or ``address`` examples for a language as ``(text, start, end)``."""
    values, templates = {
        "name": (_NAMES, _NAME_SENTENCES),
        "address": (_ADDRESSES, _ADDRESS_SENTENCES),
    }[kind]
    return fill_templates(templates[lang], values[lang])


def fill_templates(
    templates: list[str], values: list[str]
) -> list[tuple[str, int, int]]:
    """Fill each template with each value and return the text with the value's span offsets."""
    return [
        (
            template.format(value),
            template.index("{}"),
            template.index("{}") + len(value),
        )
        for template, value in product(templates, values)
    ]
