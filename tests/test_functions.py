import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tillhouse.functions import numbers, offers, text, times

NOON = dt.datetime(2025, 6, 1, 12)

CASES = {
    text.cleaned: {
        "\xa0 a  b\t\n": "a  b",
        "\u3000\u2028": None,
        "\u200ba": "\u200ba",
        "à": "à",
    },
    text.flag: {
        " Sim ": True,
        "1": True,
        "NÃO": False,
        "false": False,
        "yes": None,
        "": None,
    },
    text.url_host: {
        "http://A.b:80/x://y": "a.b:80",
        "x://h?q": "h",
        "://": "",
        "a.b/c": None,
    },
    text.name_tokens: {
        "Rádio-AB1 ra\u0301dio": ["ab1", "radio"],
        "1ª ★": ["1"],
        "": [],
    },
    numbers.strict_price: {
        " -1.5\n": Decimal("-1.5"),
        "1.0000005": Decimal("1.000001"),
        "-0.0000005": Decimal("-0.000001"),
        "0." + "1" * 60: Decimal("0.111111"),
        "15E-1": Decimal("1.5"),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        "1e999999999": None,
        "1e12": None,
        "999999999999.9999995": None,
        "١٢": None,
        "9,90": None,
        "NaN": None,
    },
    numbers.lenient_price: {
        "462.99 BRL": Decimal("462.99"),
        "-4.5": Decimal("4.5"),
        "R$ 2.480,15": Decimal("2.48015"),
        "0" * 50 + "7": Decimal(7),
        "9" * 50: None,
        "1.2.3": None,
    },
    numbers.localized_price: {
        "R$ 2.480,15": Decimal("2480.15"),
        "R$ 533.46": Decimal("533.46"),
        "7,5": Decimal(75),
        "7,50\n": Decimal(750),
        "1,2,34": None,
        "R$ .": None,
    },
    times.iso_date: {
        " 2024-02-29\t": dt.date(2024, 2, 29),
        "2025-02-29": None,
        "2025": None,
    },
    times.iso_instant: {
        "2025-06-01 12:00:00": NOON,
        "2025-06-01T09:00:00.25-03:00": NOON.replace(microsecond=250_000),
        "2025-06-01": NOON.replace(hour=0),
        "2025-06-01 12:00": None,
        "2025-06-01 23:59:60": None,
        "0000-01-01": None,
    },
    offers.first_price: {
        "de 2.480,15 por 9,99": 2480.15,
        "2480.15": 480.15,
        "2,480.15": 2.48015,
        "2.480.15": None,
        "1,234,56": None,
        "12": None,
    },
    offers.stock_status: {
        "SEM ESTOQUE": "indisponivel",
        "Indisponível": "indisponivel",
        "Disponível": "em_estoque",
        "avise-me": None,
    },
}


def assert_maps(spark, column, cases):
    cases = cases | {None: None}
    input_df = spark.createDataFrame([(value,) for value in cases], "value string")
    results = collect_rows(input_df.select("value", column.alias("result")))
    assert {row["value"]: row["result"] for row in results} == cases


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    assert_maps(spark, function("value"), CASES[function])


def test_trims_leading_and_trailing_unicode_whitespace(spark):
    padded = [
        template.format(space)
        for space in text.WHITE_SPACE
        for template in ("{}7", "7{}")
    ]
    unpadded = ["\x1f7", "7\u180e", "7\u200b", "~7~"]
    trimmed = dict.fromkeys(padded, "7")
    assert_maps(
        spark, text.trim_whitespace("value"), trimmed | dict(zip(unpadded, unpadded))
    )
    assert_maps(
        spark,
        text.full_match_or_null("value", r"\d"),
        trimmed | dict.fromkeys(unpadded),
    )


def test_keep_sign_preserves_negative_prices(spark):
    cases = {
        "-4.5 BRL": Decimal("-4.5"),
        "R$ -1.20": Decimal("-1.2"),
        "9.90 - un": Decimal("9.9"),
    }
    assert_maps(spark, numbers.lenient_price("value", keep_sign=True), cases)
    cases["-2.480,15"] = Decimal("-2480.15")
    assert_maps(spark, numbers.localized_price("value", keep_sign=True), cases)


def test_strict_first_price_parses_full_amount(spark):
    cases = dict.fromkeys(
        ["2480.15", "R$ 2,480.15.", "2.480,15 ou 9,99", "2.480.15"], 2480.15
    )
    assert_maps(
        spark, offers.first_price("value", strict=True), cases | {"1.234": None}
    )


def test_ratio_avoids_double_rounding(spark):
    cases = {
        (Decimal("10.049996"), 10): Decimal("1.00"),
        (Decimal("10.05"), 10): Decimal("1.01"),
        (Decimal("10.05"), -10): Decimal("-1.01"),
        (Decimal("-10.049996"), 10): Decimal("-1.00"),
        (Decimal("4443813.55"), 58): Decimal("76617.48"),
        (Decimal("123456789012345678901234.565"), 1): Decimal(
            "123456789012345678901234.57"
        ),
        (Decimal(1), 0): None,
    }
    input_df = spark.createDataFrame(list(cases), "a decimal(38,6), b bigint")
    results = input_df.withColumn(
        "ratio", numbers.rounded_ratio(F.col("a"), F.col("b"), 2)
    ).collect()
    assert {(row.a, row.b): row.ratio for row in results} == cases
