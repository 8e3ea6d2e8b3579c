"""Detect PII and secrets in a single text. Every pattern runs in linear time."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

from tillhouse.llm.person_names import GIVEN_NAMES, MALE, TITLES


class Entity(NamedTuple):
    """A detected entity at character offsets ``[start, stop)``. Only names have a ``gender``."""

    start: int
    stop: int
    kind: str
    gender: str | None = None


def luhn_remainder(number: str) -> int:
    """Return the Luhn sum of the digits modulo 10, which is 0 for a valid card number."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 checksum, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _count_digits(text: str) -> int:
    return sum(map(str.isdigit, text))


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HEXTETS = r"[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4})"
_SECRET_NAME = (
    r"(?i:token|secret|passw(?:or)?d|pwd|(?:api|access|private|secret)[_-]?key)"
)

# Tuples of (entity kind, regex capturing the value, validator), strictest first.
# Matched values are masked before the next detector runs.
_DETECTORS = [
    (kind, re.compile(pattern.replace(r"\d", "[0-9]")), is_valid)
    for kind, pattern, is_valid in [
        ("secret", r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b", bool),
        (
            "secret",
            r"(?<![\w-])(?:gh[pousr]_|sk-|sk_live_|xox[abps]-|AIza)([\w-]{24,}+)",
            bool,
        ),
        ("secret", rf"""{_SECRET_NAME}["']? ?= ?["']?([^\s"',;&]{{6,}}+)""", bool),
        (
            "secret",
            rf"""{_SECRET_NAME}["']?: ?["']?([^\s"',;&]{{6,}}+)""",
            _count_digits,
        ),
        ("email", r"(?<![\w.%+-])([\w.%+-]++@[\w-]++(?:\.[\w-]++)++)", bool),
        (
            "iban",
            r"\b([A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            lambda value: iban_remainder(value) == 1,
        ),
        (
            "card",
            r"(?<![\w+])(?<!\d[.,])(\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
            # Treat 16 consecutive digits as a card number even if a typo fails the Luhn check.
            lambda value: len(value) == 16 or luhn_remainder(value) == 0,
        ),
        (
            "tax_id",
            r"(?<![\w.-])(\d{3}-\d\d-\d{4}|\d{3}\.\d{3}\.\d{3}-\d\d)(?![\w-])",
            bool,
        ),
        ("ipv4", rf"(?<!\w)(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\w|\.\d)", bool),
        (
            "ipv6",
            rf"(?<![\w:])({_HEXTETS}{{7}}|{_HEXTETS}{{1,5}}::{_HEXTETS}{{0,4}})(?!\w|:\w)",
            _count_digits,
        ),
        (
            "phone",
            r"(?<![\w+-])(?<!\d\.)((?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})"
            r"(?![.-]?\d)",
            bool,
        ),
        (
            "phone",
            r"(?<![\w+])(\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){6,12})(?!\d)",
            lambda value: _count_digits(value) >= 9,
        ),
    ]
]
# Any line with a detector match also matches this prefilter, so other lines can be skipped.
_PREFILTER_PATTERN = re.compile(r"[0-9@=_-]|A(?:KIA|SIA|Iza)")
_MAX_NUMBER_LENGTH = 42

_UPPER = "A-ZÀ-ÖØ-ÞΆΈ-ΫЀ-Я"
_LOWER = "a-zß-öø-ſά-ώа-џ"
_NAME = rf"[{_UPPER}](?<![\w-].)[{_LOWER}]++(?:-?[{_UPPER}][{_LOWER}]++)*+(?!\w)"
_NAME_WORD = re.compile(_NAME)
_NAME_PAIR = re.compile(rf"({_NAME})(\.?) (?=({_NAME}))")
_GENDERS = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}


def detect_script(word: str) -> str:
    """Return the script of a word's first letter, taken from its Unicode character name."""
    return unicodedata.name(word[0], "UNKNOWN").split()[0]


def find_entities(text: str) -> list[Entity]:
    """Return entities in text order, resolving overlaps by leftmost-longest match."""
    entities = []
    for entity in sorted(
        [*_find_pattern_entities(text), *_find_person_names(text)],
        key=lambda e: (e.start, -e.stop),
    ):
        if not entities or entity.start >= entities[-1].stop:
            entities.append(entity)
    return entities


def _find_pattern_entities(text: str) -> Iterator[Entity]:
    line_end = 0
    while hit := _PREFILTER_PATTERN.search(text, line_end):
        line_start = text.rfind("\n", 0, hit.start()) + 1
        line_end = text.find("\n", hit.end())
        line_end = len(text) if line_end < 0 else line_end
        line = text[line_start:line_end]
        for kind, pattern, is_valid in _DETECTORS:
            masked_parts, copy_pos, search_pos = [], 0, 0
            while match := pattern.search(line, search_pos):
                start, stop = match.span(1)
                if is_valid(match[1]) and any(map(str.isalnum, match[1])):
                    yield Entity(line_start + start, line_start + stop, kind)
                    masked_parts += [line[copy_pos:start], "\n" * (stop - start)]
                    copy_pos = search_pos = stop
                else:
                    # A valid number may start inside a rejected match. Rescan only the tail of long matches.
                    search_pos = max(start + 1, stop - _MAX_NUMBER_LENGTH)
            line = "".join([*masked_parts, line[copy_pos:]])


def _find_person_names(text: str) -> Iterator[Entity]:
    """Detect names by a leading title or known given name, and yield every mention of their words."""
    name_labels = {}
    for first, full_stop, second in _NAME_PAIR.findall(text):
        if first in TITLES and second not in TITLES:
            gender = TITLES[first] or _GENDERS.get(second, MALE)
        elif first in _GENDERS and not full_stop and first != second:
            gender = _GENDERS[first]
            name_labels.setdefault(first, ("given_name", gender))
        else:
            continue
        name_labels.setdefault(
            second, ("given_name" if second in _GENDERS else "surname", gender)
        )
    for match in _NAME_WORD.finditer(text) if name_labels else ():
        if match[0] in name_labels:
            yield Entity(*match.span(), *name_labels[match[0]])
