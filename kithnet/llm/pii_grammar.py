"""Regex patterns for names and postal addresses in English, German, French and Spanish.

These patterns only generate candidates, so they favor recall. Each runs in linear time. A
pattern's *hint* is a simpler prefilter, without lookarounds, that matches wherever it does.
"""

from __future__ import annotations

from collections.abc import Iterable


def _any_of(alternatives: Iterable[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


# Honorifics, academic degrees, particles in street and person names, and address unit
# designators.
_ABBREVIATED_TITLES = """
    Capt Dr Lt Mr Mrs Ms Mx Prof Rev Sgt Dipl Ing Mlle Mme Pr Dña Dra Lic Sr Sra Srta
""".split()
_FULL_TITLES = """
    Dame Miss Sir Frau Herr Herrn Docteur Madame Maître Monsieur Doña Señor Señora
""".split()
TITLES = [*_ABBREVIATED_TITLES, *_FULL_TITLES]
DEGREES = "dent jur med nat phil pol rer".split()
_STREET_PARTICLES = (
    "da de del della dem den der des di du la las le los van von y".split()
)
PARTICLES = [*_STREET_PARTICLES, *"al bin dos el ibn ter".split()]
_UNITS = """
    apartment apt flat floor room ste suite unit etage whg wohnung
    appartement appt bât bâtiment étage depto dpto piso puerta
""".split()

PROPER_NOUN = (
    r"(?:\p{Lu}['’]|Ma?c|D[aeiu]|L[ae]|Fitz)?\p{Lu}[\p{Ll}\p{M}]++"
    r"(?:-\p{L}[\p{Ll}\p{M}]++){0,3}(?!\w)"
)
INITIALS = r"(?:\p{Lu}\.-?){0,2}\p{Lu}\.(?= \p{Lu})"

# Matches "Mr.", "Dipl.-Ing." and "Dr. rer. nat.".
_ABBREVIATED_TITLE = (
    rf"{_any_of(_ABBREVIATED_TITLES)}\.(?:-Ing\.)?(?: {_any_of(DEGREES)}\.){{0,2}}"
)
_NAME_PART = rf"(?:{_ABBREVIATED_TITLE}|{INITIALS}|M\.?ª|{PROPER_NOUN})"
_SURNAME_IN_CAPITALS = r"(?:\p{Lu}['’])?\p{Lu}{4,}+(?:-\p{Lu}{2,}+)?(?!\w)"
_NICKNAME = r"[\"“„«]\p{Lu}\p{Ll}{1,12}[\"”“»] "
_NAME_CONNECTOR = (
    r" (?:(?:d[aeiu]|del|della|dos|v[ao]n|ter|bin|ibn|St\.|née|geb\.) (?:(?:de[nr]?|las?|los) )?"
    rf"|{_NICKNAME})?(?:d['’]|[ae]l-)?"
)
NAME = (
    rf"(?<![\w-])(?=\p{{Lu}}){_NAME_PART}(?:{_NAME_CONNECTOR}(?:{_NAME_PART}|{_SURNAME_IN_CAPITALS}))++"
    rf"(?: [iy] {PROPER_NOUN}(?! \p{{Lu}})| I(?:II?|V)\b)?"
)

# Any character that could be uppercase, regardless of Unicode version.
_ANY_CAPITAL = r"[^\x00-@\[-\x7f\p{Ll}]"
NAME_HINT = rf"(?:{_ANY_CAPITAL}(?:[^ .]*|\.)|{_ABBREVIATED_TITLE}){_NAME_CONNECTOR}{_ANY_CAPITAL}"

# Name order used in forms and registers: "GARCÍA LÓPEZ, Ana" and "DUPONT Marie".
SURNAME_FIRST = (
    rf"(?<![\w'’-]){_SURNAME_IN_CAPITALS}(?: {_SURNAME_IN_CAPITALS})?,? {PROPER_NOUN}"
    rf"(?: {PROPER_NOUN}| \p{{Lu}}\.)?"
)
SURNAME_FIRST_HINT = rf"{_ANY_CAPITAL}{{2}},? {_ANY_CAPITAL}"

# Place names such as "Alder", "ALDER", "Henri IV", "St.-Anna-Straße" and "John-F.-Kennedy-Platz".
_PLACE_CONNECTOR = rf"(?:{_any_of(_STREET_PARTICLES)} ){{0,2}}(?:[dlDL]['’])?"
_PLACE_WORD = (
    rf"(?=\p{{Lu}})(?:{PROPER_NOUN}(?:-(?:\p{{Lu}}\.-){{1,2}}{PROPER_NOUN})?"
    r"|\p{Lu}{2,}+(?:-\p{Lu}{2,}+){0,3}(?!\w))"
)
_PLACE = (
    rf"{_PLACE_CONNECTOR}(?:(?:Dr|Gral|Mt|Prof|St[ae]?)\.[ -])?{_PLACE_WORD}"
    rf"(?:(?:(?<= Jr)\.)? {_PLACE_CONNECTOR}{_PLACE_WORD}){{0,4}}"
)
_HOUSE_NUMBER = r"[0-9]{1,5}(?:[A-Za-z]| ?bis| ?ter)?\b(?:[-–/][0-9]{1,4}[A-Za-z]?\b)?"
_ADDRESS_LINE_SEPARATOR = r"(?:, |,?\r?\n)"

# Units ("Apt 4B", "#12"), floors ("3º B", "2. OG", "4e étage", "5th floor", "ático") and
# districts ("Col. Centro").
_NAMED_UNIT = (
    rf"(?:(?i:{_any_of(_UNITS)})\.? #?|#)(?:[0-9]{{1,4}}[A-Za-z]?|[A-Z][0-9]{{0,3}})\b"
)
_STOREY = (
    r"[0-9]{1,2}(?:\.?[ºª°](?: ?(?:[A-Z]|[0-9]\.?ª|izq(?:da|uierda)?|dcha|derecha)\b)?"
    r"|(?:\. (?:OG|Stock|Etage)|(?:e|er|ème) étage|[a-z]{2} [Ff]loor)\b)"
    r"|(?<=, )(?:Erdgeschoss|rez-de-chaussée|ático|bajo|entresuelo)\b"
)
_DISTRICT = rf"(?:Col\.|Colonia|Barrio|OT) {_PLACE}"

# A town after its postal code, or before a US, UK, Canadian or Australian postal code. A standalone
# acronym after a number is excluded because it denotes a currency or a unit.
TOWN = (
    rf"(?:{_ADDRESS_LINE_SEPARATOR}| )(?:[A-Z]{{1,2}}-)?[0-9]{{4,5}} (?!\p{{Lu}}{{2,3}}\b(?![ -]\p{{Lu}}))"
    rf"{_PLACE}(?: am (?:Main|Neckar|Rhein|See)\b|(?<=(?i:cedex)) [0-9]{{1,2}}\b)?"
    rf"|(?:{_ADDRESS_LINE_SEPARATOR}{_PLACE}){{1,2}}(?:{_ADDRESS_LINE_SEPARATOR}| )(?:[A-Z]{{2}} [0-9]{{5}}(?:-[0-9]{{4}})?"
    r"|[A-Z]{1,2}[0-9][0-9A-Z]? [0-9][A-Z]{2}|[A-Z]{2} [A-Z][0-9][A-Z] [0-9][A-Z][0-9]"
    r"|(?:ACT|NSW|NT|QLD|SA|TAS|VIC|WA) [0-9]{4})\b"
)
# "Austin, Texas 78999" extends an address span but is not evidence of one, as any list can match.
_TOWN_AND_STATE = (
    rf"(?:{_ADDRESS_LINE_SEPARATOR}{_PLACE}){{2}},? [0-9]{{5}}(?:-[0-9]{{4}})?\b"
)
_UNITS_AND_TOWN = (
    rf"(?:\.?,? (?:{_NAMED_UNIT}|{_STOREY}|{_DISTRICT})){{0,2}}"
    rf"(?:(?:\.(?! ))?(?:{TOWN}|{_TOWN_AND_STATE}))?"
)

# The alternatives match, in order: "rue du 8 Mai 1945"; "N. Alder St", "av. Foch", "St John's Road"
# and "County Road 12"; "place du marché".
_STREET_AFTER_NUMBER = _any_of(
    [
        r"\p{L}++ du [0-9]{1,2}(?:er)? \p{L}++(?: 1[0-9]{3}\b)?",
        r"(?:\p{Ll}++ |rond-point |(?:\p{Ll}{2}|boul|[NSEW])\. |[NSEW] |[NS][EW] )?"
        rf"(?:[0-9]{{1,3}}(?i:[a-z]{{2}}) )?{_PLACE}(?:['’]s {_PLACE})?"
        r"(?:(?<=(?i:county road|highway|hwy|route)) [0-9]{1,4}\b)?",
        r"(?:allée|avenue|boulevard|chemin|impasse|place|quai|rue) "
        r"(?:de l['’]|d['’]|de la |d(?:u|es?) )[\p{Ll}-]++",
    ]
)
NUMBER_FIRST = rf"(?<![\w.-])(?:{_NAMED_UNIT},? )?{_HOUSE_NUMBER},? {_STREET_AFTER_NUMBER}{_UNITS_AND_TOWN}"
NUMBER_FIRST_HINT = r"\b[0-9]{1,5}(?:[A-Za-z]|bis|ter)?,? "

# A date-based street ("Calle 5 de Mayo", "Straße des 17. Juni") or any place name, followed by a
# house number ("nº 8 b", "7 # 45-10") or "s/n".
STREET_FIRST = (
    r"(?<![\w-])(?:\p{Ll}++ |(?i:(?:av|avda|blvd|cra|ctra|pza)\.|c/|p\.?º) ?)?"
    rf"(?:(?:{PROPER_NOUN} {_PLACE_CONNECTOR})?[0-9]{{1,2}}(?:\.| de) {PROPER_NOUN}|{_PLACE})"
    r"(?:,? |(?<=(?i:str))\.,? ?)"
    rf"(?:(?:[Nn]\.?[º°o]\.? ?|núm\. |número )?{_HOUSE_NUMBER}"
    rf"(?: [a-h](?=[,.;)]|$)| [A-H](?![\w'’/])| ?(?:#|N[º°o]\.?) ?{_HOUSE_NUMBER})?"
    rf"(?![.,/:-][0-9])|s/n\b){_UNITS_AND_TOWN}"
)
STREET_FIRST_HINT = (
    r"[ .º°o][0-9]{1,5}(?:[A-Za-z]|bis|ter)?(?:[-/][0-9]{1,4}[A-Za-z]?)?"
    r"(?:[.,/:-]?(?:[^0-9.,/:-]|$)|[.,/:-]{2})| s/n"
)

POST_BOX = (
    r"\b(?:P\.? ?O\.? Box|Postfach|B\.?P\.?|(?:Boîte|Case) [Pp]ostale"
    r"|Apartado(?: de [Cc]orreos| [Pp]ostal)?) [0-9]{1,6}\b(?: [0-9]{2}\b){0,2}(?![.,/][0-9])"
    rf"(?:{TOWN})?"
)
POST_BOX_HINT = r"(?:Box|fach|P\.?|ostale?|artado|orreos) [0-9]"

# German streets may be named after a landmark alone, as in "An der Mühle 3".
LANDMARK_PREFIX = r"(?:Am|Beim|Im|Zum|Zur|(?:An|Auf|Bei|Hinter|In|Unter|Vor) de[mnr]) "
