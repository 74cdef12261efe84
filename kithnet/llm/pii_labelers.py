"""Labeling functions that vote on whether a span is PII: 1 (yes), -1 (no) or 0 (abstain).

Labelers may be noisy. Their accuracies are estimated from the corpus, which works best when a
labeler can emit both positive and negative votes for the signal it checks.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import regex

from kithnet.llm import pii_grammar as grammar
from kithnet.llm.gazetteers import Gazetteers
from kithnet.llm.pii_grammar import DEGREES, PARTICLES, TITLES
from kithnet.llm.pii_patterns import BASE_KINDS, Span, extract_digits

# Prefixes of well-known access keys and payment cards.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "gho_",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)
CARD_PREFIXES = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "65")

_CONTEXT_CHARS = 40
_MAX_SUFFIX_LENGTH = 12
_MAX_ACRONYM_LENGTH = 4
_SHORT_WORD_LENGTH = 7
_CONSONANTS = "BCDFGHJKLMNPQRSTVWXZ"
_TEXTUAL_KINDS = ("name", "address")
_NON_PERSON_LISTS = ("public", "trade", "street")
_STOPWORD_LISTS = (*_NON_PERSON_LISTS, "common", "greeting", "harmless_cue")
_LEADING_LISTS = ("common", "name_cue", "address_cue")
_NAME_AFFIXES = {*PARTICLES, *DEGREES, *map(str.lower, TITLES), "née", "geb"}
_WORD = regex.compile(r"[\p{L}\p{M}]+")
_PROPER_WORD = regex.compile(rf"(?<![\w-]){grammar.PROPER_NOUN}")
_INITIALS = regex.compile(grammar.INITIALS)
_POST_BOX = regex.compile(grammar.POST_BOX)
_LANDMARK_PREFIX = regex.compile(grammar.LANDMARK_PREFIX)
_POSTAL_LAYOUT = regex.compile(
    rf"(?:{grammar.TOWN})$|^[0-9].* \p{{Lu}}\p{{Ll}}++ (?:Dr|Pl)\b"
)
_YEAR = re.compile(r"[,\s]+(?:1\d|20)\d\d ")
# Captures an optional house number (excluding years) and the words up to the next digit or comma.
_ADDRESS_PART = regex.compile(r"(\b(?!(?:19|20)\d\d )\d++\p{L}?,? )?(\p{L}[^,\n\d]*+)")
_LEADING_CAPITALS = regex.compile(r"[\p{Lu}'’-]{4,}+ [^,]*+$")
# German also capitalizes a common noun before a name: "unsere Nachbarin", "ein Brief von".
_LEADING_NOUN = regex.compile(
    r"(?<=\b(?i:d(?:as|e[mnrs]|ie)|(?:[dms]?ein|ihr|unser)(?:e[mnrs]?)?) (?:\p{Ll}{2,20}e[nrs]? )?)"
    r"\p{Lu}\p{Ll}{2,30}(?:in|er|ent|ist|eur|arzt|anwalt|chef| von) "
)
_PII_FORMAT = re.compile(
    r"\d{3}-\d\d-\d{4}|\d{4}([ -]?\d{4}){3}|(\+\d+ )?(\(\d+\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|0\d([ .]\d\d){4}|[0-9a-f]{32,64}|AKIA[A-Z0-9]{16}"
)
_NON_PII_FORMAT = re.compile(
    r"\d{4,6}|\d+(\.\d+){1,2}|\d{1,4}[./-]\d\d?[./-]\d{1,4}|\d{1,4}[/-]\d{1,4}|97[89][\d-]+"
)


@dataclass(frozen=True)
class DocumentContext:
    """A document's full text and the gazetteers used to label it."""

    text: str
    gazetteers: Gazetteers

    @cached_property
    def lower_case_words(self) -> set[str]:
        return {
            word.strip(".,;:!?()\"'")
            for word in set(self.text.split())
            if word.islower()
        }

    def spells_like(self, word: str) -> bool:
        """Return whether most of the word's trigrams occur in the document's lowercase words."""
        seen = [word[i : i + 3] in self._triples for i in range(len(word) - 2)]
        return 2 * sum(seen) > len(seen)

    @cached_property
    def _triples(self) -> set[str]:
        return {
            word[i : i + 3]
            for word in self.lower_case_words
            for i in range(len(word) - 2)
        }


@dataclass(frozen=True)
class Mention:
    """A span passed to the labelers. ``before`` and ``after`` hold its same-line context."""

    page: DocumentContext
    start: int
    end: int
    kind: str
    near_base_span: bool = False
    repeats_name: bool = False

    def lists(self, name: str, *words: str) -> bool:
        return self.page.gazetteers.lists(name, *words)

    def lists_ending(self, name: str, *words: str) -> bool:
        suffixes = (
            word[-length:] for word in words for length in range(3, _MAX_SUFFIX_LENGTH)
        )
        return self.lists(name, *suffixes)

    @cached_property
    def value(self) -> str:
        return self.page.text[self.start : self.end]

    @cached_property
    def before(self) -> str:
        return self.page.text[
            max(self.start - _CONTEXT_CHARS, 0) : self.start
        ].rpartition("\n")[2]

    @cached_property
    def after(self) -> str:
        return self.page.text[self.end : self.end + _CONTEXT_CHARS].partition("\n")[0]

    @cached_property
    def opens_sentence(self) -> bool:
        return self.before.rstrip()[-1:] in ("", ".", "!", "?")

    @cached_property
    def words(self) -> list[str]:
        return _WORD.findall(self.value.lower())

    @cached_property
    def name_words(self) -> list[str]:
        """A name's words excluding titles, initials and particles; empty for other kinds."""
        if self.kind != "name":
            return []
        words = _WORD.findall(self.value.lower().replace(" st. ", " "))
        return [word for word in words if len(word) > 1 and word not in _NAME_AFFIXES]

    @cached_property
    def unlisted_words(self) -> list[str]:
        """The name's words that are neither a known given name nor a known surname."""
        words = self.name_words
        return [
            w
            for w in words
            if not (self.lists("given_name", w) or self.lists("surname", w))
        ]

    @property
    def has_listed_name(self) -> bool:
        return len(self.unlisted_words) < len(self.name_words)

    @property
    def could_open_with_word(self) -> bool:
        """Whether a leading abbreviation starts with a vowel and may be a one-word sentence."""
        return self.opens_sentence and self.value[0] not in _CONSONANTS

    @property
    def has_title(self) -> bool:
        if self.kind != "name" or self.could_open_with_word:
            return False
        return self.words[0].title() in TITLES

    @cached_property
    def words_before(self) -> list[str]:
        return _WORD.findall(self.before.lower())[-3:]

    @cached_property
    def words_after(self) -> list[str]:
        return _WORD.findall(self.after.lower())[:2]


def extract_mentions(doc: DocumentContext, spans: list[Span]) -> list[Mention]:
    """Return mentions for the trimmed spans, plus single words that repeat a detected name."""
    mentions = []
    for i, (start, end, kind) in enumerate(spans):
        near_base_span = any(
            other.kind in BASE_KINDS
            and max(other.start - end, start - other.end) <= _CONTEXT_CHARS
            for other in spans[max(i - 1, 0) : i] + spans[i + 1 : i + 2]
        )
        if kind in _TEXTUAL_KINDS:
            start, end = _trim_span(doc, start, end, kind)
        if start < end:
            mentions.append(Mention(doc, start, end, kind, near_base_span))
    return [*mentions, *_repeated_names(doc, mentions)]


def _repeated_names(doc: DocumentContext, mentions: list[Mention]) -> Iterator[Mention]:
    """Yield standalone given names and surnames of people named in full elsewhere in the text."""
    known_names = {
        word
        for m in mentions
        if m.name_words and _is_likely_pii(m)
        for word in m.name_words
    }
    if not known_names:
        return
    covered = bytearray(len(doc.text))
    for m in mentions:
        if m.kind in ("name", *BASE_KINDS):
            covered[m.start : m.end] = [True] * (m.end - m.start)
    for match in _PROPER_WORD.finditer(doc.text):
        candidate = Mention(doc, *match.span(), "name", repeats_name=True)
        if (
            not covered[candidate.start]
            and candidate.name_words
            and known_names.issuperset(candidate.name_words)
        ):
            yield candidate


def _is_likely_pii(mention: Mention) -> bool:
    return sum(votes(mention)) > 0


def _trim_span(
    doc: DocumentContext, start: int, end: int, kind: str
) -> tuple[int, int]:
    """Strip common words, such as "Dear", from the start of an address or both ends of a name.

    A single token is kept only if it is a known given name or a street and number ("Bergstr.17").
    """
    in_gazetteer = doc.gazetteers.lists
    prefix_pattern = _INITIALS if kind == "name" else _LANDMARK_PREFIX

    def is_entity_token(token: re.Match) -> bool:
        word = token[0].lower().rstrip(".,")
        if not word[-1].isalpha() or word[0].isdigit() or in_gazetteer("street", word):
            return True
        if prefix_pattern.match(token.string, token.start()):
            return True
        if kind == "address" and in_gazetteer("street_head", word):
            return True
        return not (
            token[0].islower()
            or any(in_gazetteer(name, word) for name in _LEADING_LISTS)
        )

    def is_standalone_entity(word: str) -> bool:
        return in_gazetteer("given_name", word) if kind == "name" else "str." in word

    tokens = list(filter(is_entity_token, re.finditer(r"[^ ]+", doc.text[start:end])))
    if (
        kind == "name"
        and len(tokens) > 2
        and _LEADING_NOUN.match(doc.text, start + tokens[0].start())
    ):
        del tokens[0]
    if len(tokens) > 1 or tokens and is_standalone_entity(tokens[0][0].lower()):
        return start + tokens[0].start(), (
            start + tokens[-1].end() if kind == "name" else end
        )
    return start, start


def _vote(positive: object, negative: object) -> int:
    return bool(positive) - bool(negative)


def _binary_vote(positive: object) -> int:
    return 1 if positive else -1


def regex_format(mention: Mention) -> int:
    """Vote for initials and postal or ID formats, and against dates, versions and plain numbers."""
    if mention.kind == "name":
        has_initials = (
            _INITIALS.match(mention.value) and not mention.could_open_with_word
        )
        return _vote(has_initials, not mention.name_words)
    if mention.kind == "address":
        return _vote(
            _POSTAL_LAYOUT.search(mention.value) or _POST_BOX.match(mention.value),
            False,
        )
    if mention.kind in (*BASE_KINDS, "spelled_email") or _PII_FORMAT.fullmatch(
        mention.value
    ):
        return 1
    return _vote(False, _NON_PII_FORMAT.fullmatch(mention.value))


def regex_validity(mention: Mention) -> int:
    """Vote on whether an IBAN has a valid checksum or an IPv6 address is well formed."""
    if mention.kind == "iban":
        digits = [
            str(int(character, 36)) for character in mention.value.replace(" ", "")
        ]
        return _binary_vote(int("".join(digits[4:] + digits[:4])) % 97 == 1)
    if mention.kind == "ipv6":
        try:
            ipaddress.IPv6Address(mention.value)
        except ValueError:
            return -1
        return _binary_vote(len(re.findall(r"\w+", mention.value)) > 2)
    return 0


def regex_randomness(mention: Mention) -> int:
    """Vote for random-looking keys and numbers, and against placeholders and plain words."""
    value = mention.value
    if mention.kind == "secret":
        is_plain = value.isalpha() and not value.startswith(KEY_PREFIXES)
        return _vote(len(re.findall(r"\d+", value)) > 1 and mention.words, is_plain)
    digits = (
        extract_digits(value) if mention.kind not in ("address", "iban", "ipv6") else ""
    )
    return _vote(len(set(digits)) > 4, len(set(digits)) < 3) if len(digits) >= 9 else 0


def gazetteer_people(mention: Mention) -> int:
    """Vote for known given names and surnames, unless a word indicates an organization or place.

    A name with a title never gets a negative vote, since any word can follow a title.
    """
    if mention.has_title:
        return _vote(mention.has_listed_name, False)
    unlisted_words = mention.unlisted_words
    if any(mention.lists(name, *unlisted_words) for name in _NON_PERSON_LISTS):
        return -1
    if mention.lists("place_head", *mention.name_words[:1]):
        return -1
    return (
        1
        if mention.has_listed_name
        else _vote(False, mention.lists("place", *unlisted_words))
    )


def gazetteer_vocabulary(mention: Mention) -> int:
    """Vote for multi-word names with no common words, according to the gazetteers or the document.

    Capitalization is uninformative at the start of a sentence, so a two-word name there must begin
    with a word spelled unlike the document's lowercase words and must not end the sentence. Short
    all-caps words are ignored as possible acronyms. Abstain on an all-caps prefix, as in
    "ERROR Timeout".
    """
    doc, value, words = mention.page, mention.value, mention.name_words

    def is_common_word(word: str) -> bool:
        if word in doc.lower_case_words or any(
            mention.lists(n, word) for n in _STOPWORD_LISTS
        ):
            return True
        if mention.has_listed_name or len(word) <= _SHORT_WORD_LENGTH:
            return False
        return mention.lists_ending("common_ending", word)

    if any(map(is_common_word, mention.unlisted_words)):
        return _vote(
            False, not mention.has_title or mention.lists("common", *words[:1])
        )
    if _LEADING_CAPITALS.match(value):
        return 0
    words = [
        word
        for word in words
        if len(word) > _MAX_ACRONYM_LENGTH or word.upper() not in value
    ]
    if len(words) == 2 and mention.opens_sentence:
        return _vote(
            not (doc.spells_like(words[0]) or mention.after.startswith(".")), False
        )
    return _vote(len(words) > 1, False)


def gazetteer_streets(mention: Mention) -> int:
    """Vote on whether an address has a street or landmark term, as a word or compound suffix."""
    value, words = mention.value, mention.words
    if mention.kind != "address" or _POST_BOX.match(value):
        return 0
    # Skip a leading two-letter acronym, as in "3 CT SCANS".
    if words and len(words[0]) == 2 and words[0].upper() in value:
        words = words[1:]
    if (
        mention.lists("street", *words)
        or mention.lists_ending("street_ending", *words)
        or value.lower().startswith("c/")
        or _has_street_word_in_position(mention)
    ):
        return 1
    has_prefix = _LANDMARK_PREFIX.match(value)
    has_landmark = not value[0].isdigit() and mention.lists_ending(
        "landmark_ending", *words
    )
    if has_prefix or has_landmark:
        return _vote(has_prefix and has_landmark, False)
    # Any street name is plausible when followed by a postal code and town.
    postal_match = _POSTAL_LAYOUT.search(value)
    return _vote(False, not postal_match or _YEAR.match(postal_match[0]))


def _has_street_word_in_position(mention: Mention) -> bool:
    """Match "Cuesta del Sol 2" and "19 Tanners Row", but not "Row 4" or "Silent Hill 2"."""
    for house_number, part in _ADDRESS_PART.findall(mention.value.lower()):
        first, *rest = _WORD.findall(part)
        if rest and mention.lists("street_head", first):
            return True
        if house_number and mention.lists("street_tail", *rest[-1:]):
            return True
    return False


def gazetteer_issuers(mention: Mention) -> int:
    """Vote based on card and key issuer prefixes and common email domains."""
    if mention.kind in ("email", "spelled_email"):
        return _binary_vote(mention.lists("mail_domain", *mention.words[1:]))
    if mention.kind in ("card", "id_number"):
        digits = extract_digits(mention.value)
        return _vote(
            len(digits) in (15, 16) and digits.startswith(CARD_PREFIXES),
            len(digits) < 8,
        )
    return _vote(mention.value.startswith(KEY_PREFIXES), False)


def context_cues(mention: Mention) -> int:
    """Vote based on preceding cue words, abstaining for names that start a sentence.

    Cues like "invoice" or "order" count against a number, but not against the recipient's name.
    Field labels are matched by suffix, as in "Lieferadresse:".
    """
    if mention.kind == "name" and mention.opens_sentence:
        return 0
    nearest_words = (
        mention.words_before[-1:]
        if mention.kind in _TEXTUAL_KINDS
        else mention.words_before
    )
    cue_list = f"{mention.kind}_cue"
    field_label = (
        nearest_words
        if mention.kind in _TEXTUAL_KINDS and mention.before.endswith(": ")
        else []
    )
    return _vote(
        mention.lists(cue_list, *mention.words_before)
        or mention.lists_ending(cue_list, *field_label),
        mention.lists("harmless_cue", *nearest_words),
    )


def context_grammar(mention: Mention) -> int:
    """Vote for titles and speech verbs, and against articles and product or place cues."""
    if mention.kind != "name":
        return 0
    if mention.has_title:
        return 1
    if mention.lists("article", *mention.before.lower().split()[-1:]):
        return -1
    before = [] if mention.opens_sentence else mention.words_before
    is_object = mention.lists("thing_cue", *before[-2:]) and not mention.lists(
        "companion", *before
    )
    return _vote(mention.lists("speech", *mention.words_after), is_object)


def context_position(mention: Mention) -> int:
    """Vote for identifiers near other PII, and against numbers by a currency or percent sign."""
    if mention.kind in _TEXTUAL_KINDS:
        return 0
    is_amount = mention.before.endswith(("$", "€", "£")) or re.match(
        " ?%(?!%)", mention.after
    )
    return _vote(mention.near_base_span, is_amount)


def context_repetition(mention: Mention) -> int:
    """Vote for a single word that is part of a likely name elsewhere in the document."""
    return _vote(mention.repeats_name, False)


LABELERS = (
    regex_format,
    regex_validity,
    regex_randomness,
    gazetteer_people,
    gazetteer_vocabulary,
    gazetteer_streets,
    gazetteer_issuers,
    context_cues,
    context_grammar,
    context_position,
    context_repetition,
)


def votes(mention: Mention) -> list[int]:
    return [labeler(mention) for labeler in LABELERS]


def traits(mention: Mention) -> list[str]:
    """Extract the span features that the final classifier relies on when votes are sparse."""
    context_features = [
        *(f"follows {word}" for word in mention.words_before[-1:]),
        *(f"precedes {word}" for word in mention.words_after[:1]),
    ]
    if mention.kind in _TEXTUAL_KINDS:
        return [
            *context_features,
            *(f"has {word}" for word in sorted(set(mention.words))),
        ]
    shape = re.sub(r"(.)\1+", r"\1", "".join(map(_character_class, mention.value)))
    return [
        *context_features,
        f"shape {shape if len(shape) <= 12 else ''.join(sorted(set(shape)))}",
        f"length {len(mention.value).bit_length()} digits {min(len(extract_digits(mention.value)), 20)}",
        f"begins {mention.value[:4]}",
    ]


def _character_class(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return "9" if character.isdigit() else character
