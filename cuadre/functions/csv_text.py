"""Column expressions that split raw CSV text into records and fields.

Spark's CSV reader applies one header to all files, hides encoding errors and field counts, and
rewrites line endings inside quotes, so inputs are parsed with these expressions instead.

Malformed quoting is parsed leniently: a quote that doesn't open a field, or is never closed, is
treated as a literal character. A bare carriage return terminates a record.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching time linear and stack usage constant on long fields.
QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{QUOTED_TEXT}")?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_records(text: Column) -> Column:
    """Split file contents into records, dropping the BOM, line terminators and empty lines."""
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return F.regexp_extract_all(body, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes inside them. Empty fields become null."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
    )
