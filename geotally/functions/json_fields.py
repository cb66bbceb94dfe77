"""JSON field checks on Spark's variant type, evaluated in the JVM.

A text counts only if it is exactly one JSON value: ``try_parse_json`` itself
stops after the first value and ignores what follows.  The variant keeps the JSON type of every field: integers that fit a long are
``BIGINT``, other integers and fractions ``DECIMAL``, exponents ``DOUBLE``,
strings ``STRING`` and a JSON null ``VOID``.  That is enough to tell a JSON
integer from a quoted number or a fraction without any Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.functions.staging import with_computed


def parse(text: Column) -> Column:
    """The text as a variant, NULL unless it is one JSON value and nothing else.

    The text is parsed as the first of two array elements.  The second is a hash of the text, so that it only comes
    out as the second and last element if the text itself is a single value.
    """
    return _alone(_sealed(text), text)


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Append column ``text`` as the variant ``name``, as ``parse`` gives it, reading the text only once per row."""
    sealed = with_computed(df, "_sealed", _sealed(F.col(text)))
    return with_computed(sealed, name, _alone(F.col("_sealed"), F.col(text))).drop("_sealed")


def _sealed(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _alone(sealed: Column, text: Column) -> Column:
    alone = (F.try_variant_get(sealed, "$[1]", "bigint") == F.xxhash64(text)) & F.variant_get(sealed, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(sealed, "$[0]", "variant"))


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object (never null)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, path: str) -> Column:
    """The variant at a JSON path (NULL when absent)."""
    return F.variant_get(v, path, "variant")


def json_type(v: Column, path: str) -> Column:
    """Type name of the value at a path: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID, OBJECT<...>; NULL if absent."""
    return F.schema_of_variant(field(v, path))


def present(v: Column, path: str) -> Column:
    """The field exists and is not a JSON null."""
    t = json_type(v, path)
    return t.isNotNull() & (t != "VOID")


def is_long(v: Column, path: str) -> Column:
    """A JSON integer (no fraction, exponent or quotes) within the long range."""
    return F.coalesce(json_type(v, path) == "BIGINT", F.lit(False))


def is_string(v: Column, path: str) -> Column:
    """A JSON string."""
    return F.coalesce(json_type(v, path) == "STRING", F.lit(False))


def is_number(v: Column, path: str) -> Column:
    """Any JSON number."""
    t = json_type(v, path)
    return F.coalesce((t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL"), F.lit(False))


def get_long(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "bigint")


def get_string(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def get_double(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def digits_id(v: Column, path: str) -> Column:
    """A JSON string of ASCII digits that fits a long, as that long; NULL otherwise."""
    s = F.when(is_string(v, path), get_string(v, path))
    ok = s.rlike("^[0-9]+$")
    return F.when(ok, s.try_cast("bigint"))
