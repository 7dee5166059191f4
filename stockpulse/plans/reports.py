"""Ranking reports over the landed lookup and trade tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import ingest, reports
from stockpulse.sources import tables
from stockpulse.sources.topics import read_topic


def most_checked_stock(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The stock looked up most often."""
    return reports.most_checked_stocks(tables.call_log(spark, data_dir), k=k)


def most_purchased_stocks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five stocks bought in the largest total quantity, with mean price per share."""
    return reports.most_purchased_stocks(tables.trade_log(spark, data_dir), k=k)


def least_purchased_stocks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five bought stocks with the smallest total quantity."""
    return reports.least_purchased_stocks(tables.trade_log(spark, data_dir), k=k)


def most_sold_stocks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five stocks sold in the largest total quantity."""
    return reports.most_sold_stocks(tables.trade_log(spark, data_dir), k=k)


def least_sold_stocks(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five sold stocks with the smallest total quantity."""
    return reports.least_sold_stocks(tables.trade_log(spark, data_dir), k=k)


def highest_sale_prices(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five sales with the highest price per share."""
    return reports.highest_sale_prices(tables.trade_log(spark, data_dir), k=k)


def lowest_sale_prices(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five sales with the lowest price per share."""
    return reports.lowest_sale_prices(tables.trade_log(spark, data_dir), k=k)


def highest_purchase_prices(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five purchases with the highest price per share."""
    return reports.highest_purchase_prices(tables.trade_log(spark, data_dir), k=k)


def lowest_purchase_prices(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five purchases with the lowest price per share."""
    return reports.lowest_purchase_prices(tables.trade_log(spark, data_dir), k=k)


def raw_trades_most_purchased(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """From raw trade-topic records: apply the trade ingest rules, then rank
    the stocks bought most.  Redelivered copies count again."""
    records = read_topic(spark, tables.table_path(data_dir, tables.TRADE_RECORDS))
    trades = ingest.trade_events(records, columns=["stock_name", "quantity", "price", "event_type"])
    return reports.most_purchased_stocks(trades, k=k)


MOST_CHECKED_STOCK_SQL = """
SELECT stock_name, COUNT(stock_name) AS call_frequency
FROM call_log
GROUP BY stock_name
ORDER BY call_frequency DESC NULLS LAST, stock_name ASC NULLS LAST
LIMIT 1
"""


def _side_totals_sql(word: str, total: str, direction: str) -> str:
    return f"""
WITH side AS (SELECT * FROM trade_log WHERE event_type LIKE '%{word}%')
SELECT stock_name,
       CAST(SUM(quantity) AS BIGINT) AS {total},
       AVG(CASE WHEN quantity <> 0 THEN price / quantity END) AS avg_price_per_stock
FROM side
GROUP BY stock_name
ORDER BY {total} {direction} NULLS LAST, stock_name ASC NULLS LAST
LIMIT 5
"""


def _side_prices_sql(word: str, direction: str) -> str:
    return f"""
WITH side AS (SELECT * FROM trade_log WHERE event_type LIKE '%{word}%')
SELECT stock_name, CASE WHEN quantity <> 0 THEN price / quantity END AS price_per_stock
FROM side
ORDER BY price_per_stock {direction} NULLS LAST, stock_name ASC NULLS LAST
LIMIT 5
"""


MOST_PURCHASED_STOCKS_SQL = _side_totals_sql("buy", "total_quantity_purchased", "DESC")
LEAST_PURCHASED_STOCKS_SQL = _side_totals_sql("buy", "total_quantity_purchased", "ASC")
MOST_SOLD_STOCKS_SQL = _side_totals_sql("sell", "total_quantity_sold", "DESC")
LEAST_SOLD_STOCKS_SQL = _side_totals_sql("sell", "total_quantity_sold", "ASC")
HIGHEST_SALE_PRICES_SQL = _side_prices_sql("sell", "DESC")
LOWEST_SALE_PRICES_SQL = _side_prices_sql("sell", "ASC")
HIGHEST_PURCHASE_PRICES_SQL = _side_prices_sql("buy", "DESC")
LOWEST_PURCHASE_PRICES_SQL = _side_prices_sql("buy", "ASC")
