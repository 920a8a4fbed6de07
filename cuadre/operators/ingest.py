"""Parsing of raw string records into the sales schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.errors import MissingColumnError
from cuadre.functions.numbers import parse_price, parse_quantity
from cuadre.schema import MISSING_TOKENS, SALES_COLUMNS

NUMBER_PARSERS = {"cantidad": parse_quantity, "precio_unitario": parse_price}


def select_columns(df: DataFrame, columns: Sequence[str] = SALES_COLUMNS) -> DataFrame:
    """Select columns by exact name, raising ``MissingColumnError`` if any are missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnError(missing)
    return df.select(*columns)


def present(field: Column, missing_tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return the field unchanged, or null if it exactly matches a missing-value token."""
    return F.when(~field.isin(*missing_tokens), field)


def cast_records(
    records: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Cast the five string fields to the sales table's types. Other columns pass through.

    Missing-value tokens and invalid numbers become null, and no rows are dropped. Override
    ``missing_tokens`` if, for example, ``NA`` is a valid region.
    """
    fields = {name: present(F.col(name), missing_tokens) for name in SALES_COLUMNS}
    numeric_fields = {
        name: parse(F.col(name)) for name, parse in NUMBER_PARSERS.items()
    }
    return records.withColumns(fields).withColumns(numeric_fields)
