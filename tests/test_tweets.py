"""Scoreability reasons and the intake filters (track terms and language)."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from marketlens.functions.matching import matches_track_terms
from marketlens.operators import tweets as TW

from .helpers import topic_rows


def test_scoreability_reasons(spark):
    # Made-up messages for the test; the last two are deliberately broken.
    messages = ['{"text":"hi"}', '{"text":""}', '{"limit":{"track":5}}', '{"text":null}', '{"text":5}',
                '[1]', '{"text":"cut', '{"text":"a"} x']
    fields = TW.with_tweet_fields(topic_rows(spark, "tweets", messages))
    got = [r.reason for r in fields.orderBy("offset").collect()]
    assert got == [None, None, "no_text", "wrong_type", "wrong_type", "not_object", "malformed", "malformed"]


def test_track_terms(spark):
    symbols = ["VRDX", "ARC", "ARCO", "XO"]
    cases = [("$VRDX up", True), ("#vrdx", True), ("VRDX.", True), ("VRDXY", False), ("MARCH", False),
             ("ARCO", True), ("VR​DX", False), ("＄VRDX", True), ("XOXO", False), ("x_VRDX", False),
             ("éVRDX", False), ("1VRDX", False), ("(vRdX)", True), ("", False)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "text string")
    got = [r[0] for r in df.select(matches_track_terms(F.col("text"), symbols)).collect()]
    assert got == [want for _, want in cases]


def test_intake_filter_language_and_terms(spark):
    docs = [{"text": "$VRDX", "lang": "en"}, {"text": "$VRDX", "lang": "es"}, {"text": "$VRDX"},
            {"text": "nothing", "lang": "en"}, {"text": "$vrdx", "lang": "en", "user": {"name": "VRDX"}}]
    rows = topic_rows(spark, "tweets", [json.dumps(d) for d in docs])
    fields = TW.with_tweet_fields(rows)
    kept = [r.offset for r in TW.intake_filter(fields, ["VRDX"]).collect()]
    assert sorted(kept) == [0, 4]
    any_lang = [r.offset for r in TW.intake_filter(fields, ["VRDX"], language=None).collect()]
    assert sorted(any_lang) == [0, 1, 2, 4]
