"""Strict JSON on top of Spark's VARIANT parser.

Messages are one JSON value each. Spark's ``try_parse_json`` already rejects
NaN, Infinity, single quotes, leading zeros and raw control characters, and
keeps the last of repeated keys when ``spark.sql.variant.allowDuplicateKeys``
is on, but it stops after the first complete value and ignores trailing
text. Parsing the message as the first element of a two-element array whose
second element is a fixed marker closes that gap: trailing text either breaks
the array or changes its length or its second element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Second element of the wrapping array; a message that ends a complete value
# with exactly ',"<marker>"]' would pass, which no real message does.
_END_MARKER = "~end-of-message~"

# Spark's schema names of the VARIANT types a JSON number can take.
NUMBER_SCHEMA = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARKER}"]')))


def _unwrapped(wrapped: Column) -> Column:
    complete = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER))
                & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(complete, F.variant_get(wrapped, "$[0]", "variant"))


def staged(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add computed columns through a one-row generator.

    The optimizer pushes filters through projections by copying the
    expressions they use, and through repartitions into the scan. A column
    produced by a generator stays where it is computed: a later filter on it
    runs after it, in the spread-out tasks, and computes nothing twice.
    """
    row = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(row)))


def with_parsed(df: DataFrame, text: str, out: str = "_doc") -> DataFrame:
    """Add ``out``: VARIANT of ``text`` when it is exactly one strict-JSON value, else NULL.

    A JSON ``null`` message gives a variant null, which is not SQL NULL.

    The message is parsed once per row. The parsed value is produced by a
    generator (a one-element ``inline``), which the optimizer does not push
    filters through; a filter on a parsed field therefore never re-inlines the
    parser into the scan's filter, where it would run once per reference.
    """
    wrapped = df.withColumn("_wrapped", _wrapped(F.col(text)))
    return staged(wrapped, {out: _unwrapped(F.col("_wrapped"))}).drop("_wrapped")


def value_kind(text: Column | str, parsed: Column) -> Column:
    """JSON type of a whole message: object, array, string, number, boolean, null.

    NULL when the message is not strict JSON. For a valid message the type is
    fixed by its first non-blank character, which avoids walking the value.
    """
    text = F.col(text) if isinstance(text, str) else text
    first = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (F.when(parsed.isNull(), F.lit(None).cast("string"))
            .when(first == "{", "object")
            .when(first == "[", "array")
            .when(first == '"', "string")
            .when(first == "n", "null")
            .when(first.isin("t", "f"), "boolean")
            .otherwise("number"))


def field(parsed: Column, name: str) -> Column:
    """Top-level field of an object as VARIANT; SQL NULL when absent."""
    return F.try_variant_get(parsed, f"$['{name}']", "variant")


def field_type(value: Column) -> Column:
    """Spark's schema name of a VARIANT value ('STRING', 'BIGINT', 'VOID', ...)."""
    return F.schema_of_variant(value)


def is_json_string(value: Column) -> Column:
    return F.coalesce(field_type(value) == "STRING", F.lit(False))


def is_json_number(value: Column) -> Column:
    return F.coalesce(field_type(value).rlike(NUMBER_SCHEMA), F.lit(False))


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_bigint_truncated(value: Column) -> Column:
    """A JSON number truncated toward zero to BIGINT; NULL outside the range."""
    return F.try_variant_get(value, "$", "bigint")


def exact_integer(value: Column) -> Column:
    """A JSON number written as an integer within BIGINT, exactly; NULL for anything else."""
    return F.when(field_type(value).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), as_bigint_truncated(value))


def digits_to_bigint(text: Column) -> Column:
    """A string of optional sign and ASCII digits as BIGINT; NULL otherwise or out of range."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def type_name(schema: Column) -> Column:
    """Index mapping type of a VARIANT value, from its schema name (see :func:`field_type`).

    One of array, boolean, float, integer, null, object, string. Spark stores a
    number written without '.', 'e' or 'E' as BIGINT, or as DECIMAL(p,0) with
    p >= 19 when it exceeds BIGINT; other numbers come back as DECIMAL with a
    fraction or DOUBLE. A whole number of 19 or more digits written with a
    fraction looks the same as an integer: see :func:`long_float_fields`.
    """
    return (F.when(schema.startswith("OBJECT"), "object")
            .when(schema.startswith("ARRAY"), "array")
            .when(schema == "STRING", "string")
            .when(schema == "BOOLEAN", "boolean")
            .when(schema == "VOID", "null")
            .when(schema.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), "integer")
            .when(schema.rlike(r"^DECIMAL\((19|[2-3][0-9]),0\)$"), "integer")
            .when(schema.rlike(NUMBER_SCHEMA), "float"))


def field_schemas(parsed: Column) -> Column:
    """``field`` and ``schema`` of every top-level field of an object, without what the schema says about nested values."""
    return F.transform(F.map_entries(parsed.try_cast("map<string,variant>")), lambda e: F.struct(
        e["key"].alias("field"), F.substring_index(field_type(e["value"]), "<", 1).alias("schema")))


def long_float_fields(text: Column) -> Column:
    """Names of the fields written with a fraction, for messages with a number such as 12345678901234567890.0.

    Only such long numbers lose their fraction in a VARIANT; for other messages the result is NULL.
    """
    fields = F.from_json(text, "map<string,string>")
    return F.when(text.rlike(r"[0-9]{19}\.0"), F.map_keys(F.map_filter(fields, lambda _, v: v.rlike("[.eE]"))))
