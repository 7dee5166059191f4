"""Missing events stored once, and losses on bad days, on small made-up rows."""

import pytest

from stockpulse.operators.risk import tail_risk
from stockpulse.plans.catalog import backfill_missing_events
from stockpulse.schemas import CALL_COLUMN_NAMES
from stockpulse.sources.backfill import backfill_event_table


def call(stock, ms):
    return tuple({"stock_name": stock, "event_type": f"check_stock_{stock}", "query_timestamp": ms}.get(c) for c in CALL_COLUMN_NAMES)


def test_a_second_run_of_the_job_finds_nothing(spark, data_root, tmp_path):
    assert backfill_missing_events(spark, f"{data_root}/sf0.001", str(tmp_path)).count() > 0
    assert backfill_missing_events(spark, f"{data_root}/sf0.001", str(tmp_path)).count() == 0


def test_bad_days_of_all_holdings_together(spark):
    day = 86_400
    holdings = spark.createDataFrame([("UP", 100.0), ("SHORT", -50.0), ("QUIET", 10.0), ("UNQUOTED", None)], "stock_name string, market_value double")
    # 21 days make 2 bad ones: day 3 loses 10, days 5 and 6 lose 5 each and the earlier counts
    rows = [("UP", d * day + 60, {3: -0.2, 5: -0.05}.get(d, 0.01)) for d in range(21) if d != 6]
    rows += [("SHORT", 3 * day, -0.2), ("SHORT", 6 * day, 0.1), ("OTHER", 40 * day, -0.9), ("QUIET", 2 * day, None)]
    found = tail_risk(holdings, spark.createDataFrame(rows, "stock_name string, date long, daily_return double"))
    assert {r.stock_name: r.bad_day_result for r in found.collect()} == {"UP": pytest.approx(-12.5), "SHORT": pytest.approx(5.0), "QUIET": 0.0}


def test_no_days_give_no_result(spark):
    holdings = spark.createDataFrame([("UP", 100.0)], "stock_name string, market_value double")
    returns = spark.createDataFrame([], "stock_name string, date long, daily_return double")
    assert [tuple(r) for r in tail_risk(holdings, returns).collect()] == [("UP", 100.0, None)]
