"""Parse quantities and prices from CSV text. Invalid input yields null and never raises.

A valid number has an optional sign, ASCII digits with at most one decimal point, an optional
exponent and optional surrounding spaces. Keep these expressions small: codegen puts them in one
method with the rest of the load, and the JVM doesn't JIT-compile methods larger than 8 KB.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.schema import PRICE_TYPE

_MANTISSA = r"^ *+[+-]?(?=\.?\d)\d*+\.?\d*+"
# Casting expands every digit, so values with exponents longer than five digits are never cast.
_CASTABLE = rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,5}})? *\z"
_UNDERFLOW = rf"{_MANTISSA}[eE]-0*+\d{{6,}} *\z"
_ZERO = r"^ *+[+-]?(?=\.?0)0*+\.?0*+(?:[eE][+-]?\d++)? *\z"
_PLAIN_QUANTITY = r"^-?\d{1,18}\z"


def parse_quantity(text: Column) -> Column:
    """Parse a 64-bit integer: ``2.0`` and ``2e0`` yield 2, while ``2.5`` yields null."""
    rounded = text.try_cast("decimal(19,0)")
    is_integer = _significant_digits(rounded.cast("string")) == _significant_digits(
        text
    )
    return (
        F.when(text.rlike(_PLAIN_QUANTITY), text.try_cast("bigint"))
        .when(text.rlike(_ZERO), 0)
        .when(text.rlike(_CASTABLE), F.when(is_integer, rounded.try_cast("bigint")))
    )


def parse_price(text: Column) -> Column:
    """Parse a price, rounding half-up to four decimals. More than 14 integer digits yields null."""
    return F.coalesce(
        F.when(text.rlike(_CASTABLE), text.try_cast(PRICE_TYPE)),
        F.when(text.rlike(f"{_ZERO}|{_UNDERFLOW}"), F.lit(0).cast(PRICE_TYPE)),
    )


def repair_quantity(text: Column) -> Column:
    """Like :func:`parse_quantity`, allowing one word after the number, as in ``3 pzas``."""
    return parse_quantity(F.regexp_replace(text, r" [A-Za-z]++ *\z", ""))


def repair_price(text: Column) -> Column:
    """Like :func:`parse_price`, allowing a leading ``$`` and a decimal comma, as in ``$12,50``."""
    without_currency = F.regexp_replace(text, r"^ *\$", "")
    return parse_price(F.regexp_replace(without_currency, r",(?=\d\d? *\z)", "."))


def _significant_digits(number: Column) -> Column:
    return F.btrim(F.regexp_replace(number, r"[eE].*|\D", ""), F.lit("0"))
