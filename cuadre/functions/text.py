"""Normalize manually entered names for case-, whitespace- and accent-insensitive matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadre.schema import REGIONS

_SPACE = r"\p{IsWhite_Space}"
_COMBINING_MARKS = r"[\x{0300}-\x{036F}]"


def trim_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(text, rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def plain_form(text: Column) -> Column:
    """Normalize non-null text: strip accents, lowercase, and trim and collapse whitespace.

    Spark has no Unicode decomposition function, but it bundles ICU for collations. Calling ICU
    directly keeps execution in the JVM.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(False)
    )
    folded = F.lower(F.regexp_replace(decomposed, _COMBINING_MARKS, ""))
    return F.trim(F.regexp_replace(folded, f"{_SPACE}+", " "))


def normalize_region(text: Column) -> Column:
    """Map a region to its canonical name, ignoring ASCII case. Unmatched text is unchanged."""
    region_map = F.map_from_arrays(
        F.lit([name.lower() for name in REGIONS]), F.lit(list(REGIONS))
    )
    ascii_lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.try_element_at(region_map, ascii_lower), text)


def mask_digits(text: Column) -> Column:
    """Replace every ASCII digit with 9: ``15/01/2025`` becomes ``99/99/9999``."""
    return F.translate(text, string.digits, "9" * len(string.digits))
