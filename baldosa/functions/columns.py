"""Column expressions used by the operators: all built-in Spark functions.

Everything here returns a :class:`Column`, so it runs inside whole-stage code
generation and never calls Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words the listing reports count in descriptions (bright, renovated,
# building fees, spectacular, barbecue area, terrace, staircase, gallery).
LISTING_KEYWORDS = ["luminoso", "reciclado", "expensas", "espectacular", "quincho", "terraza", "escalera", "galeria"]


def col(c: str | Column) -> Column:
    """A column from a name or an existing column."""
    return F.col(c) if isinstance(c, str) else c


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den``; null when either side is null or the divisor is 0."""
    return F.try_divide(col(num).cast("double"), F.when(col(den) != 0, col(den).cast("double")))


def standard_area(total: str | Column, covered: str | Column, weight: float = 0.5) -> Column:
    """Covered area plus ``weight`` times the uncovered part; null if either is null."""
    return col(covered) + F.lit(weight) * (col(total) - col(covered))


def safe_log(c: str | Column) -> Column:
    """Natural log; null for null, zero or negative input."""
    return F.when(col(c) > 0, F.log(col(c).cast("double")))


def keyword_flag(text: str | Column, word: str) -> Column:
    """1 when the lower-cased text contains ``word``, 0 otherwise, null for null text."""
    return F.when(col(text).isNull(), F.lit(None).cast("int")).otherwise(
        F.lower(col(text)).contains(word).cast("int")
    )


def composite_key(cols: Sequence[str | Column], sep: str = "--") -> Column:
    """``a--b`` identifier from the decimal text of each part."""
    return F.concat_ws(sep, *[col(c).cast("string") for c in cols])


def null_if_in(c: str | Column, values: Sequence) -> Column:
    """The value, or null when it is one of the placeholder ``values``."""
    return F.when(col(c).isin(*values), F.lit(None)).otherwise(col(c))


# A whole text that is a decimal number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number(c: str | Column) -> Column:
    """Text to double when the text, without white space around it, is a decimal number, else null."""
    trimmed = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Map listed values to their canonical form; other values pass through."""
    if not mapping:
        return col(c)
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    table = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(table, col(c)), col(c))


def equal_width_bin(x: str | Column, lo: Column, hi: Column, k: int) -> Column:
    """Right-closed equal-width bin 1..k of ``x`` on [lo, hi]; the minimum is in bin 1."""
    width = (hi - lo) / F.lit(float(k))
    raw = F.ceil((col(x) - lo) / width).cast("int")
    binned = F.least(F.greatest(raw, F.lit(1)), F.lit(k))
    return F.when(col(x).isNull(), F.lit(None).cast("int")).when(hi == lo, F.lit(1)).otherwise(binned)


def normal_density(z: str | Column) -> Column:
    """Standard normal density."""
    return F.exp(-col(z) * col(z) / 2.0) / F.lit(2.5066282746310002)


def bool_to_double(c: str | Column) -> Column:
    """A boolean column as 0.0/1.0."""
    return col(c).cast("double")
