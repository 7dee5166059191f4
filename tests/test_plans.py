"""Physical plans: no Python evaluation, pushed-down filters and pruned
columns at the scan, per-partition top-k instead of a full sort."""


from stockpulse.operators import ingest
from stockpulse.plans import activity as activity_jobs
from stockpulse.plans import reports as report_jobs
from stockpulse.sources import tables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_top_k_not_full_sort(spark, data_root):
    df = report_jobs.most_purchased_stocks(spark, f"{data_root}/sf0.01")
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    df = report_jobs.highest_sale_prices(spark, f"{data_root}/sf0.01")
    plan = plan_of(df)
    assert "ReadSchema: struct<stock_name:string,quantity:int,price:double,event_type:string>" in plan
    assert "PushedFilters: [IsNotNull(event_type), StringContains(event_type,sell)]" in plan


def test_ingest_runs_in_the_jvm(spark, data_root):
    records = spark.read.parquet(tables.table_path(f"{data_root}/sf0.01", tables.TRADE_RECORDS))
    plan = plan_of(ingest.trade_events(records))
    assert "Python" not in plan


def test_daily_activity_aggregates_partially_before_the_shuffle(spark, data_root):
    plan = plan_of(activity_jobs.daily_trade_activity(spark, f"{data_root}/sf0.01"))
    assert "partial_count" in plan or "partial_sum" in plan


def test_topic_records_are_parsed_once(spark, data_root):
    records = spark.read.parquet(tables.table_path(f"{data_root}/sf0.01", tables.TRADE_RECORDS))
    for df in (ingest.trade_events(records), ingest.rejected_records(records, ingest.TRADE_KIND)):
        assert plan_of(df).count("parseJson") == 1


def test_quote_bodies_are_parsed_once(spark, data_root):
    from stockpulse.operators import prices

    payloads = tables.quote_payloads(spark, f"{data_root}/sf0.01")
    assert plan_of(prices.parse_price_history(payloads)).count("from_json") == 1


def test_correlation_tiles_are_spread_over_tasks(spark, data_root):
    from stockpulse.plans import prices as price_jobs

    plan = plan_of(price_jobs.return_correlations(spark, f"{data_root}/sf0.01"))
    head = plan.split("FlatMapGroupsInPandas", 1)[1]
    assert "Exchange hashpartitioning(tile_lo" in head
