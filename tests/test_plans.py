"""Physical plans of the averaging jobs: JVM-only, hash aggregates, pruned scans."""

from __future__ import annotations

from marketlens.operators import quotes as Q
from marketlens.operators import mentions as M
from marketlens.plans.quote_jobs import price_averages, quote_rows
from marketlens.plans.sentiment_jobs import sentiment_averages
from marketlens.sources.watchlist import watchlist_symbols
from marketlens.tables import read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_average_plan(spark, sf_small):
    plan = physical(price_averages(Q.valid_quotes(quote_rows(spark, sf_small)), 5))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<partition:int,offset:bigint,seq:bigint,value:string>"


def test_sentiment_average_plan(spark, sf_small):
    symbols = watchlist_symbols(spark, sf_small)
    records = M.mentioning_records(read_table(spark, sf_small, "scored_tweet_log"), symbols)
    plan = physical(sentiment_averages(M.valid_mentions(records), 15))
    assert "EvalPython" not in plan
    assert "SortAggregate" not in plan and "HashAggregate" in plan
