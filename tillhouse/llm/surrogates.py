"""Pseudonymize personal data and secrets with realistic surrogates instead of placeholders.

Numbers and addresses are mapped by a keyed, format-preserving permutation, and common names are
permuted among names of the same gender and script. The mapping is therefore consistent and
one-to-one across the corpus without a lookup table or a shuffle. Any other surname maps to one of
over ten million synthetic surnames. Within a document, each surrogate is also checked against all
real values and all other surrogates, and regenerated for that document on a collision.
"""

import hashlib
import re
import string
import unicodedata
from collections.abc import Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.entities import (
    Entity,
    find_entities,
    iban_remainder,
    luhn_remainder,
    detect_script,
)
from tillhouse.llm.permutations import keyed_hash, next_in_cycle, permute
from tillhouse.llm.person_names import GIVEN_NAMES, SURNAMES, generate_surname

# Digits and the basic lowercase Latin, Cyrillic and Greek letters.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_OCTETS = {
    width: [str(octet) for octet in range(256) if len(str(octet)) == width]
    for width in (1, 2, 3)
}
_NAME_POOLS = {"given_name": GIVEN_NAMES, "surname": SURNAMES}
# After this many collisions, treat the pool as exhausted and append another part to the surrogate.
_DRAWS_PER_PART = 64

_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())])
_REWRITE = pa.struct([("text", pa.string()), ("entities", pa.list_(_SPAN))])
_REWRITE_DDL = (
    "struct<text:string, entities:array<struct<start:int, stop:int, kind:string>>>"
)


def replace_personal_data(docs: DataFrame, secret: str) -> DataFrame:
    """Return each row as a ``document`` struct with pseudonymized text, plus its ``entities``.

    Each entity has a ``kind`` and a code point range [``start``, ``stop``) in the new text.
    The kinds are email, phone, card, iban, tax_id, ipv4, ipv6, secret, given_name and surname.
    Anyone who knows ``secret`` can reverse the permutations, so protect it like the original data.

    Text without entities, including null or empty text, is unchanged. The result depends only on
    the text and the secret, so null ids and duplicate rows have no effect.
    """
    key = hashlib.sha256(secret.encode()).digest()

    @F.arrow_udf(_REWRITE_DDL)
    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        results = (pseudonymize_text(text.as_py() or "", key) for text in texts)
        return pa.array([result if result[1] else None for result in results], _REWRITE)

    result_df = docs.select(
        F.struct("*").alias("document"),
        pseudonymize_batch(F.make_valid_utf8("text")).alias("new"),
    )
    document = F.col("document").withField(
        "text", F.expr("nvl(new.text, document.text)")
    )
    return result_df.select(
        document.alias("document"), F.expr("nvl(new.entities, array()) AS entities")
    )


def pseudonymize_text(text: str, key: bytes) -> tuple[str, list[tuple[int, int, str]]]:
    """Return the text with its entities replaced, and the span and kind of each surrogate."""
    entities = find_entities(text)
    used_values = {
        _normalize_value(text[entity.start : entity.stop]) for entity in entities
    }
    attempt_by_value: dict[str, int] = {}
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for entity in entities:
        value = text[entity.start : entity.stop]
        normalized = _normalize_value(value)
        if normalized not in attempt_by_value:
            candidates = (
                (n, _normalize_value(_generate_surrogate(value, entity, key, n)))
                for n in count()
            )
            attempt_by_value[normalized], candidate = next(
                (n, c) for n, c in candidates if c not in used_values
            )
            used_values.add(candidate)
        surrogate = _generate_surrogate(
            value, entity, key, attempt_by_value[normalized]
        )
        parts += [text[input_pos : entity.start], surrogate]
        start = output_pos + entity.start - input_pos
        input_pos = entity.stop
        output_pos = start + len(surrogate)
        spans.append((start, output_pos, entity.kind))
    return "".join([*parts, text[input_pos:]]), spans


def _normalize_value(value: str) -> str:
    """Lowercase and remove spaces, hyphens and parentheses so that formatting variants match."""
    return re.sub(r"[ ()-]", "", value.lower())


def _generate_surrogate(value: str, entity: Entity, key: bytes, attempt: int) -> str:
    tweaks = (
        f"{entity.kind}/{attempt}/{part}"
        for part in range(attempt // _DRAWS_PER_PART + 1)
    )
    return "-".join(
        _generate_candidate(value, entity, hashlib.blake2b(t.encode(), key=key))
        for t in tweaks
    )


def _generate_candidate(value: str, entity: Entity, hasher: hashlib.blake2b) -> str:
    """Generate a candidate that preserves the value's format and non-identifying parts."""
    match entity.kind:
        case "given_name" | "surname":
            return _generate_name(value, entity, hasher)
        case "ipv4":
            octets = value.split(".")
            return ".".join(
                permute(octets, [_OCTETS[len(octet)] for octet in octets], hasher)
            )
        case "email":
            address, dot, tld = value.rpartition(".")
            return _scramble_characters(address, hasher) + dot + tld
        case "phone":
            country_code = re.match(r"(\+\d{1,3}(?=\D)|\+\d)?", value)[0]
            return country_code + _scramble_characters(
                value.removeprefix(country_code), hasher
            )
        case "card":
            payload = value[0] + _scramble_characters(value[1:-1], hasher)
            return payload + str(
                (luhn_remainder(value) - luhn_remainder(payload + "0")) % 10
            )
        case "iban":
            account = _scramble_characters(value[4:], hasher)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case _:
            return _scramble_characters(value, hasher)


def _generate_name(value: str, entity: Entity, hasher: hashlib.blake2b) -> str:
    """Map a common name to another in its pool, falling back to a synthetic surname."""
    for pool in _NAME_POOLS[entity.kind].values():
        if value in pool:
            return next_in_cycle(value, pool, hasher)
    return generate_surname(
        detect_script(value), entity.gender, keyed_hash(hasher, value)
    )


def _scramble_characters(value: str, hasher: hashlib.blake2b) -> str:
    """Map digits to digits and letters to letters of the same case and script; hex stays hex."""
    positions = [i for i, character in enumerate(value) if character.isalnum()]
    symbols = [value[i].lower()[0] for i in positions]
    is_hex = _is_hex(symbols)
    alphabet_by_symbol = {
        symbol: _get_alphabet(symbol, is_hex) for symbol in set(symbols)
    }
    alphabets = [alphabet_by_symbol[symbol] for symbol in symbols]
    symbols = permute(symbols, alphabets, hasher)
    # Cycle-walk if a non-hex value maps to hex, which would collide with a hex value's surrogate.
    while _is_hex(symbols) != is_hex:
        symbols = permute(symbols, alphabets, hasher)
    characters = list(value)
    for i, symbol in zip(positions, symbols):
        characters[i] = symbol.upper() if value[i].isupper() else symbol
    return "".join(characters)


def _is_hex(symbols: Sequence[str]) -> bool:
    return set(symbols) <= set(string.hexdigits)


def _get_alphabet(symbol: str, is_hex: bool) -> Sequence[str]:
    """Return the valid replacements for ``symbol``. Any two alphabets are equal or disjoint."""
    if is_hex and symbol.isalpha():
        return "abcdef"
    for alphabet in _ALPHABETS:
        if symbol in alphabet:
            return alphabet
    # For accented letters and other scripts, use nearby code points with the same properties.
    nearby_chars = set(map(chr, range(ord(symbol) & ~0x7F, (ord(symbol) | 0x7F) + 1)))
    properties = _character_properties(symbol)
    return sorted(
        char
        for char in nearby_chars.difference(*_ALPHABETS)
        if _character_properties(char) == properties
    )


def _character_properties(symbol: str) -> tuple[str, str, bool]:
    return (
        detect_script(symbol),
        unicodedata.category(symbol),
        symbol.upper().lower() == symbol,
    )
