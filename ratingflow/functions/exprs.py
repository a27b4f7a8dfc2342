"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; (?U) makes \s match Unicode white space too.
UNICODE_TRIM = r"(?U)^\s+|\s+$"
UNICODE_BLANK = r"(?U)^\s*$"
# A decimal number written as text: optional sign, digits, optional fraction
# and exponent, nothing else.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(c, lo: float = 1.0, hi: float = 5.0) -> Column:
    """Limit a value to [lo, hi].  Apply fallbacks first: a null stays null."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(lo), F.least(F.lit(hi), c)))


def valid_stars(c="stars") -> Column:
    """Stars that count as a rating: non-null and within [1, 5]."""
    c = col_(c)
    return c.isNotNull() & (c >= 1.0) & (c <= 5.0)


def trim_ws(c) -> Column:
    """Strip leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(col_(c), UNICODE_TRIM, "")


def is_blank(c) -> Column:
    """Null, empty, or only white space."""
    c = col_(c)
    return c.isNull() | c.rlike(UNICODE_BLANK)


def missing_text(c) -> Column:
    c = col_(c)
    return c.isNull() | (c == "")


def number_text(c) -> Column:
    """Shortest decimal text of a number, with no trailing '.0' (4.0 -> '4')."""
    return F.regexp_replace(col_(c).cast("string"), r"\.0$", "")


def md5_bucket(user_col="user_id", business_col="business_id") -> Column:
    """First two hex digits of md5(user_id + '|' + business_id)."""
    return F.substring(F.md5(F.concat(col_(user_col), F.lit("|"), col_(business_col))), 1, 2)


def bucket_fold(bucket_col="bucket", folds: int = 5) -> Column:
    """Fold of a rating: its two-hex-digit bucket read as a number, mod ``folds``."""
    return (F.conv(col_(bucket_col), 16, 10).cast("int") % F.lit(folds)).cast("int")


def gauge_pct(score) -> Column:
    """Percent of the five-star scale, halves rounded up: floor(score*100/5 + 0.5).

    A score too large for an integer percent gives null instead of failing.
    """
    s = col_(score)
    return F.floor(s * 100.0 / 5.0 + 0.5).try_cast("int")


def gauge_band(pct) -> Column:
    p = col_(pct)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < 33, "low").when(p <= 65, "medium").otherwise("high"))


def gauge_rating(pct) -> Column:
    """The rating the gauge shows: 0.05 per percent, to one decimal."""
    p = col_(pct)
    return F.floor((p + 1) / 2) / 10.0
