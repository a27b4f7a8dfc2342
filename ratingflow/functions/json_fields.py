"""Typed access to the fields of JSON text, evaluated inside the JVM.

``one_object`` decides whether text is exactly one JSON object.  Spark's JSON
parsers read the first value and ignore what follows it, so the text is also
parsed wrapped as ``[text]`` and as ``[text,0]``: only a single complete value
gives arrays of one and two elements.  Fields are then read from the parsed
VARIANT, checking the JSON type of each, so a number is never taken for a
string or the other way round.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ratingflow.functions.exprs import DECIMAL_TEXT, col_, trim_ws

NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def one_object(text) -> Column:
    """True when ``text``, ignoring surrounding white space, is one JSON object.

    A field name may repeat; the last value counts.  Spark refuses that unless
    the session allows it, so it is allowed here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    t = trim_ws(text)
    single = F.json_array_length(F.concat(F.lit("["), t, F.lit("]")))
    with_tail = F.json_array_length(F.concat(F.lit("["), t, F.lit(",0]")))
    return (F.coalesce(t.startswith("{") & (single == 1) & (with_tail == 2), F.lit(False))
            & F.try_parse_json(t).isNotNull())


def parse_object(text) -> Column:
    """VARIANT of the trimmed text when it is one JSON object, else null."""
    return F.when(one_object(text), F.try_parse_json(trim_ws(text)))


def field(v, name: str) -> Column:
    """A top-level field of a VARIANT object as a VARIANT; null when absent."""
    return F.try_variant_get(col_(v), f"$.{name}", "variant")


def json_type(f) -> Column:
    """JSON type name of a VARIANT value: STRING, BIGINT, DOUBLE, VOID (null) ..."""
    return F.schema_of_variant(col_(f))


def string_field(f) -> Column:
    """The value's text when it is a JSON string, else null."""
    f = col_(f)
    return F.when(json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def number_field(f) -> Column:
    """The value as a double when it is a JSON number, else null."""
    f = col_(f)
    return F.when(json_type(f).rlike(NUMERIC_TYPE), F.try_variant_get(f, "$", "double"))


def number_or_numeric_text(f) -> Column:
    """A JSON number, or a string holding a decimal number, as a double."""
    f = col_(f)
    t = json_type(f)
    s = F.try_variant_get(f, "$", "string")
    return (F.when(t.rlike(NUMERIC_TYPE), F.try_variant_get(f, "$", "double"))
            .when((t == "STRING") & s.rlike(DECIMAL_TEXT), s.try_cast("double")))


def whole_number_field(f) -> Column:
    """A JSON number with no fractional part, as a bigint, else null."""
    f = col_(f)
    d = number_field(f)
    return F.when(d == F.floor(d), F.try_variant_get(f, "$", "bigint"))
