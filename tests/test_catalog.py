"""Catalog tables: registration, description and ad-hoc SQL over them."""

from stockpulse.plans import catalog as catalog_jobs
from stockpulse.sources import tables


def test_adhoc_sql_reads_both_tables(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    weeks = catalog_jobs.adhoc_event_sql(spark, data_dir).collect()
    calls = tables.call_log(spark, data_dir).where("stock_name IS NOT NULL AND query_timestamp IS NOT NULL").count()
    trades = tables.trade_log(spark, data_dir).where("stock_name IS NOT NULL AND transaction_timestamp IS NOT NULL").count()
    assert (sum(r.lookups for r in weeks), sum(r.trades for r in weeks)) == (calls, trades)
