import re
import string
import time
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import create_documents_df, edge_case_documents
from tillhouse.llm.entities import find_entities, iban_remainder, luhn_remainder
from tillhouse.llm.person_names import FEMALE, GIVEN_NAMES, MALE, SURNAMES
from tillhouse.llm.surrogates import replace_personal_data, pseudonymize_text

KEY = b"made up"

# All names, addresses, numbers and credentials in this file are synthetic test data.
VALUES = [
    ("email", "", "Jo.Doe-7@mail.example.com"),
    ("email", "", "иван@пример.рф"),
    ("phone", "", "+1 (017) 555-7713"),
    ("phone", "", "+44 20 7946 0958"),
    ("phone", "", "+5511987654321"),
    ("phone", "", "(212) 555-0187"),
    ("card", "", "4111 1111 1111 1111"),
    ("card", "", "9807915762804490"),
    ("iban", "", "DE89 3704 0044 0532 0130 00"),
    ("tax_id", "", "078-05-1120"),
    ("ipv4", "", "203.0.113.57"),
    ("ipv6", "", "2001:db8::8a2e:370:7334"),
    ("secret", "AKIA", "MADEUP0123456789"),
    ("secret", 'token = "', "04dbebab91ab85687d33eeaaf9ac699e"),
    ("secret", "password=", "hunter2hunter2"),
]


def shape(text):
    for pattern, placeholder in (
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ):
        text = re.sub(pattern, placeholder, text)
    return text


def get_surrogates(text, key=KEY):
    pseudonymized, spans = pseudonymize_text(text, key)
    return [pseudonymized[start:stop] for start, stop, _ in spans]


@pytest.mark.parametrize(("kind", "lead", "value"), VALUES)
def test_surrogate_preserves_entity_type_and_format(kind, lead, value):
    text = f"see {lead}{value}, or not"
    pseudonymized, [(start, stop, detected_kind)] = pseudonymize_text(text, KEY)
    assert (detected_kind, text[start:stop]) == (kind, value)
    assert value not in pseudonymized and shape(pseudonymized) == shape(text)
    assert [entity[:3] for entity in find_entities(pseudonymized)] == [
        (start, stop, kind)
    ]
    assert (
        get_surrogates(f"{lead}{value}")
        == [pseudonymized[start:stop]]
        != get_surrogates(text, b"other key")
    )


def test_detects_adjacent_entities():
    for _, prefix, value in VALUES:
        for _, next_prefix, next_value in VALUES:
            text = f"{prefix}{value} {next_prefix}{next_value}"
            assert [text[e.start : e.stop] for e in find_entities(text)] == [
                value,
                next_value,
            ]


def test_check_digits_stay_valid():
    card, iban = get_surrogates("378282246310005 and GB82WEST12345698765432")
    assert luhn_remainder(card) == 0 and iban_remainder(iban) == 1


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0. CC BY-NC 4.0.",
        "On 2025-07-01 at 10:30:15 it cost 1,234,567.89, up 3.1415926535897932 from v1.2.3.4.5",
        "The secret: patience. A token of thanks from New York. std::vector, 999.1.1.1, +12 points",
        "It was Anna. Nobody knew. Order 1234567890123 @ noon",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert pseudonymize_text(text, KEY) == (text, [])


def test_names_preserve_gender_script_and_coreference():
    text = "Maria Keller met John Keller. Keller left; Maria saw Ольга Орлова and Mr. Brandt."
    maria, keller, john, *repeat_mentions, olga, orlova, brandt = get_surrogates(text)
    assert repeat_mentions == [keller, keller, maria] and keller != brandt
    assert maria in GIVEN_NAMES["LATIN", FEMALE] and john in GIVEN_NAMES["LATIN", MALE]
    assert olga in GIVEN_NAMES["CYRILLIC", FEMALE]
    assert re.fullmatch("[А-Я][а-я]+(ина|ова|ская)", orlova)
    assert get_surrogates("Ольга Петрова")[1] in SURNAMES["CYRILLIC", FEMALE]
    assert re.fullmatch("[Α-Ω][ά-ώ]+ης", get_surrogates("Νίκος Καρράς")[1])


def test_case_and_spacing_variants_share_a_surrogate():
    lower, upper, compact, spaced = get_surrogates(
        "a@b.org A@B.ORG 4111111111111111, 4111 1111 1111 1111"
    )
    assert lower.upper() == upper and compact == spaced.replace(" ", "")


def test_surrogates_do_not_collide_when_pool_is_exhausted():
    names = SURNAMES["LATIN", MALE]
    addresses = [
        f"1.{a}.{b}.{c}" for a in range(10) for b in range(10) for c in range(10)
    ]
    surrogates = get_surrogates(
        " ; ".join([*(f"Mr. {name}" for name in names), *addresses])
    )
    assert len(set(surrogates)) == len(surrogates) == len(names) + len(addresses)
    assert not set(surrogates) & {*names, *addresses}


def test_distinct_values_do_not_collide_across_documents():
    assert len({pseudonymize_text(f"{n:03}@a.io", KEY)[0] for n in range(1000)}) == 1000


def test_values_of_same_format_are_permuted_without_fixed_points():
    for letters in (string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"):
        values = [f"{a}@{b}.io" for a in letters for b in string.ascii_lowercase]
        surrogates = [pseudonymize_text(value, KEY)[0] for value in values]
        assert sorted(surrogates) == sorted(values)
        assert all(old != new for old, new in zip(values, surrogates))


def test_repeated_pseudonymization_does_not_restore_original():
    seen = ["078-05-1120"]
    for _ in range(100):
        seen.append(pseudonymize_text(seen[-1], KEY)[0])
    assert len(set(seen)) == len(seen)


def test_letters_of_any_script_can_be_replaced():
    for letter in filter(
        str.isalnum, map(chr, [*range(0x600), *range(0x600, 0x20000, 97)])
    ):
        value = f"{letter}{letter}@example.com"
        assert value not in pseudonymize_text(value, KEY)[0]


def test_distinct_names_do_not_collide_across_documents():
    given_names = [name for names in GIVEN_NAMES.values() for name in names]
    rare_names = ["Q" + "".join(letters) for letters in product("abcdefgh", repeat=3)]
    names = [*given_names, *SURNAMES["LATIN", MALE], *rare_names]
    assert len({get_surrogates(f"Dr. {name}")[0] for name in names}) == len(names)
    assert get_surrogates("Mr. Qabc") == get_surrogates("Anna Keller and Dr. Qabc")[2:]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text() | st.sampled_from(["@a.b", "token=", "Dr. ", "Anna "])).map(
        "".join
    )
)
def test_only_entities_change(text):
    def get_text_outside_spans(text, spans):
        boundaries = [0, *(offset for span in spans for offset in span[:2]), len(text)]
        return [
            text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]

    assert get_text_outside_spans(
        *pseudonymize_text(text, KEY)
    ) == get_text_outside_spans(text, find_entities(text))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a-", "Aa-", "Aa", "a@", "token=", "f:", "+1 "]
)
def test_long_repetitive_input_takes_linear_time(unit):
    start_time = time.process_time()
    pseudonymize_text(unit * 50_000 + "=", KEY)
    assert time.process_time() - start_time < 10


def test_replace_personal_data_handles_edge_case_rows(spark):
    clean_rows = edge_case_documents()
    pii_text = "write to jo@example.com today"
    docs = create_documents_df(
        spark, [*clean_rows, (1, pii_text), (1, pii_text), (None, pii_text)]
    )
    result = replace_personal_data(docs, "made up")
    assert result.select("document.*").columns == docs.columns
    unchanged_df = result.filter("size(entities) = 0").select(
        "document.doc_id", "document.text"
    )
    assert_same_rows(
        unchanged_df, [{"doc_id": doc_id, "text": text} for doc_id, text in clean_rows]
    )
    texts = [row.document.text for row in result.filter("size(entities) = 1").collect()]
    assert len(texts) == 3 and len(set(texts)) == 1 and "example" not in texts[0]
    assert (
        replace_personal_data(create_documents_df(spark, []), "made up").collect() == []
    )
