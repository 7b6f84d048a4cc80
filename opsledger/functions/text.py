"""Text cleaning of landed CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that a CSV export reader treats as missing (the pandas defaults).
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Extra missing-value spelling accepted in incident resolution dates.
RESOLVED_DATE_NULL_TOKENS = ("Na",)

# Unicode white space at either end of a label.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Plain decimal and whole-number text, as the catalogue accepts sizes and row counts.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_PLAIN_WHOLE = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c, extra: tuple[str, ...] = ()) -> Column:
    """The field, or null when it is one of the CSV missing-value tokens."""
    c = _col(c)
    tokens = [F.lit(t) for t in CSV_NULL_TOKENS + tuple(extra)]
    return F.when(~c.isin(*tokens), c)


def strip_space(c) -> Column:
    """Remove Unicode white space at both ends, as Python's str.strip does."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def numeric_id(c) -> Column:
    """Numeric text as a 64-bit id truncated toward zero; other text gives null.

    '17.0' gives 17, '1.7' gives 1, '-3.9' gives -3; 'x', '12a' and '1,024' give
    null.  Decimal arithmetic keeps 64-bit ids exact where a double would not.
    """
    # The fraction is cut off as text, as a cast would round a long one.
    whole = F.regexp_replace(_col(c), r"^(\s*[+-]?[0-9]+)\.[0-9]*(\s*)\z", "$1$2")
    return whole.try_cast("decimal(38,10)").try_cast("bigint")


def is_plain_decimal(c) -> Column:
    """True for text such as 12, -3, 1000.5 or .5; false for 1e6, 1,024.5 or abc."""
    return _col(c).rlike(_PLAIN_DECIMAL)


def is_plain_whole(c) -> Column:
    """True for text such as 12 or -3; false for 12.5, 1e6 or n/a."""
    return _col(c).rlike(_PLAIN_WHOLE)


def equals_ignore_case(c, value: str) -> Column:
    """Lower-cased comparison without trimming; null gives false."""
    return F.coalesce(F.lower(_col(c)) == F.lit(value.lower()), F.lit(False))
