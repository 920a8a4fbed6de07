"""Tests for column expressions. The malformed dates, numbers and names are synthetic."""

import random
import re
import unicodedata
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from cuadre.functions.dates import lenient_day, sale_day
from cuadre.functions.money import amount, to_cents
from cuadre.functions.numbers import parse_price, parse_quantity
from cuadre.functions.rows import row_hash
from cuadre.functions.text import normalize_region, plain_form, trim_white_space
from cuadre.session import configured
from cuadre.sources.literals import literal_frame
from tests.support import rows, make_sale, make_sales_df


def evaluate(spark, expression, values, data_type="string"):
    """Apply the expression to a ``fecha`` column of values and return ``{value: result}``."""
    df = literal_frame(
        spark, [(value,) for value in values], f"fecha {data_type}"
    ).repartition(2)
    return dict(rows(df.select("fecha", expression(F.col("fecha")).alias("result"))))


def test_sale_day_requires_valid_iso_date_prefix(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2025-01-31T23:45:00-06:00": date(2025, 1, 31),
        "2025-02-10 08:30:00": date(2025, 2, 10),
        "1582-10-10": date(1582, 10, 10),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31 ": date(9999, 12, 31),
    } | dict.fromkeys(
        [
            "2025-1-6",
            "2025",
            "2023-02-29",
            "2025-13-01",
            "15/01/2025",
            " 2025-01-06",
            "2025-01-06.",
        ]
        + ["2025-01-06\n", "0000-01-01", "٢٠٢٥-٠١-٠٦", "", None]
    )
    assert evaluate(spark, lambda _: sale_day(), expected) == expected


def test_lenient_date_parsing(spark):
    parseable = [
        "2025-1-6",
        "2025/01/6",
        "6/1/2025",
        "06/01/2025 10:00",
        "2025-01-06T01",
    ]
    unparseable = [
        "2025-01/06",
        "6-1-2025",
        "1/13/2025",
        "6/1/25",
        "2025-1-666",
        "20250106",
        "",
    ]
    expected = dict.fromkeys(parseable, date(2025, 1, 6)) | dict.fromkeys(unparseable)
    assert evaluate(spark, lenient_day, expected) == expected


def test_to_cents_rounds_half_to_even(spark):
    cases = {
        "0.125": "0.12",
        "0.375": "0.38",
        "1.015": "1.02",
        "-0.125": "-0.12",
        "0.1251": "0.13",
    }
    expected = {Decimal(exact): Decimal(rounded) for exact, rounded in cases.items()}
    assert evaluate(spark, to_cents, expected, "decimal(38,4)") == expected


def test_amount_is_exact_at_max_magnitude(spark):
    sales_df = make_sales_df(
        spark, [make_sale(cantidad=-(2**63), precio="99999999999999.9999")]
    )
    assert Fraction(sales_df.select(amount()).first()[0]) == -(2**63) * Fraction(
        10**18 - 1, 10**4
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_quantity(spark, ansi):
    expected = {
        **dict.fromkeys(
            ["2", "2.0", "2.", "2e0", " +2 ", ".2E1", "200e-2", "0" * 50 + "2"], 2
        ),
        **dict.fromkeys(["0", "-0.0", "0e99999999999999999999"], 0),
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.000": -(2**63),
        "1" + "0" * 60 + "e-59": 10,
    } | dict.fromkeys(
        [
            "2.5",
            "2." + "0" * 60 + "1",
            "9223372036854775808",
            "1e19",
            "1e-99999999",
            "1e99999999",
        ]
        + [
            "abc",
            "1,200",
            "-",
            ".",
            "e1",
            "1e",
            "+-8",
            "1 2",
            "2\n",
            "٢",
            "0x2",
            "2d",
            "",
            None,
        ]
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, parse_quantity, expected) == expected


def test_parse_price(spark):
    cases = {
        **dict.fromkeys(["10.5", "10.50", "1.05E+01", " 10.5 ", "10.49995"], "10.5"),
        **dict.fromkeys(["0.00004999", "1e-99999999", "0e999", "-0"], "0"),
        "5e-5": "0.0001",
        "-0.00005": "-0.0001",
        "99999999999999.99994": "99999999999999.9999",
    }
    expected = {text: Decimal(value) for text, value in cases.items()} | dict.fromkeys(
        ["99999999999999.99995", "1e14", "1e99999999999"]
        + ["12,50", "$3", "inf", "NaN", "1.2.3", None]
    )
    assert evaluate(spark, parse_price, expected) == expected


def test_numeric_parsing_matches_exact_fractions(spark):
    rng = random.Random(1)
    tokens = [
        "",
        "0",
        "00",
        "5",
        "49",
        "99999",
        "123456789",
        ".",
        ".",
        "e1",
        "E-3",
        "-",
        "+",
        " ",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(8000)}
    texts = [text for text in texts if not re.search(r"[eE]-?\d{3}", text)]
    quantities = evaluate(spark, parse_quantity, texts)
    prices = evaluate(spark, parse_price, texts)
    for text in texts:
        quantity = price = None
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            value = Fraction(Decimal(text))
            unscaled = int(abs(value) * 10**4 + Fraction(1, 2))
            quantity = (
                value if value.denominator == 1 and -(2**63) <= value < 2**63 else None
            )
            price = (
                Fraction(unscaled if value > 0 else -unscaled, 10**4)
                if unscaled < 10**18
                else None
            )
        assert (quantities[text], prices[text]) == (quantity, price), text


def test_plain_form_matches_unicodedata_normalization(spark):
    names = [
        "  CAFÉ\xa0 Añil\t",
        "Łódź",
        "ﬁn ½",
        "İSTANBUL",
        "ΟΔΟΣ Α",
        "한글",
        "a\x85b",
        "é　",
        "",
    ]

    def normalize_name(name):
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", name)
            if not 0x300 <= ord(c) <= 0x36F
        )
        return " ".join("".join(base_chars).lower().split())

    assert evaluate(spark, plain_form, names) == {
        name: normalize_name(name) for name in names
    }


def test_region_normalization_only_fixes_ascii_case_and_padding(spark):
    def clean_region(column):
        return normalize_region(trim_white_space(column))

    canonical = {"\xa0nORTE\t": "Norte", "sur": "Sur"}
    expected = canonical | {"ſur": "ſur", " En  línea ": "En  línea", " ": ""}
    assert evaluate(spark, clean_region, expected) == expected


def test_row_hash_distinguishes_null_positions(spark):
    sales_df = make_sales_df(
        spark,
        [make_sale(region="x", producto=None), make_sale(region=None, producto="x")],
    )
    assert sales_df.select(row_hash()).distinct().count() == 2
