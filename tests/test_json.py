"""Strict JSON: one complete value, no NaN, no trailing text, last repeated key wins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.functions import json as J

# Made-up messages for the test; several are deliberately broken JSON.
CASES = [
    ('{"a":1}', "object"),
    (' {"a":1}\n', "object"),
    ('[1,2]', "array"),
    ('3', "number"),
    ('"s"', "string"),
    ('null', "null"),
    ('true', "boolean"),
    ('{"a":1} x', None),          # trailing text
    ('{"a":1}{"b":2}', None),     # two values
    ('{"a":1}]', None),
    ('{"a":1},0]', None),
    ('{"a":NaN}', None),
    ('NaN', None),
    ('{"a":Infinity}', None),
    ("{'a':1}", None),            # single quotes
    ('{"a":01}', None),           # leading zero
    ('{"a":[1,2}', None),         # cut off
    ('{"symbol":"A","pri', None),
    ('', None),
]


@pytest.mark.parametrize("text,kind", CASES)
def test_value_kind(spark, text, kind):
    df = J.with_parsed(spark.createDataFrame([(text,)], "value string"), "value")
    got = df.select(J.value_kind("value", F.col("_doc")).alias("k")).first()["k"]
    assert got == kind


def test_last_repeated_key_wins(spark):
    df = J.with_parsed(spark.createDataFrame([('{"a":1,"a":2}',)], "value string"), "value")
    assert df.select(J.as_bigint_truncated(J.field(F.col("_doc"), "a"))).first()[0] == 2


def test_absent_and_null_fields_differ(spark):
    df = J.with_parsed(spark.createDataFrame([('{"p":null}',)], "value string"), "value")
    row = df.select(J.field(F.col("_doc"), "p").isNull().alias("p_absent"),
                    J.field(F.col("_doc"), "q").isNull().alias("q_absent"),
                    J.field_type(J.field(F.col("_doc"), "p")).alias("p_type")).first()
    assert (row.p_absent, row.q_absent, row.p_type) == (False, True, "VOID")


def test_digits_to_bigint(spark):
    texts = ["12", "+12", "-7", "007", "12.5", " 12 ", "12\n", "9223372036854775808", "", "１２"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(J.digits_to_bigint(F.col("t"))).collect()]
    assert got == [12, 12, -7, 7, None, None, None, None, None, None]
