"""Scores of how unusual each trade is for its stock.

Three robust scores per trade, each relative to the same stock's trades:

* ``price_score``: ``|price - median| / (1.4826 * MAD)`` of the unit price;
* ``size_score``: the same on ``log(1 + |quantity|)``, with zero, negative and
  missing quantities scored as fully unusual (``MISSING_SCORE``);
* ``timing_score``: rarity of the trade's UTC hour of day for the stock,
  ``-log10`` of the share of the stock's trades in that hour.

``anomaly_score`` is the largest of the three and ``flagged`` marks scores
above ``threshold``.  Medians and MADs come from ``percentile_approx``
sketches, which merge partial states, so a stock with a large share of the
trades is aggregated before any shuffle; per-stock statistics (one row per
stock, or per stock and hour) are then joined back to the trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAD_SCALE = 1.4826
MISSING_SCORE = 10.0
ACCURACY = 10_000


def _score(value: str) -> F.Column:
    spread = F.lit(MAD_SCALE) * F.col(f"{value}_mad")
    dev = F.abs(F.col(value) - F.col(f"{value}_median"))
    return F.when(F.col(value).isNull(), F.lit(None)).when(spread > 0, dev / spread).otherwise(
        F.when(dev > 0, F.lit(MISSING_SCORE)).otherwise(F.lit(0.0))
    )


def trade_anomaly_scores(trades: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Every trade with a named stock, scored; duplicates are scored alike.

    Three passes over the trades: per-stock medians and the hour-of-day
    histogram (24 conditional counts) in one aggregate, the absolute
    deviations from the medians in a second, and the scoring join."""
    t = trades.where(F.col("stock_name").isNotNull()).withColumn(
        "log_size", F.when(F.col("quantity") > 0, F.log1p(F.col("quantity").cast("double")))
    ).withColumn(
        "hour", F.when(F.col("transaction_timestamp").isNotNull(),
                       F.pmod(F.floor(F.col("transaction_timestamp") / F.lit(3_600_000)), F.lit(24)).cast("int"))
    )
    centre = t.groupBy("stock_name").agg(
        F.percentile_approx("price", 0.5, ACCURACY).alias("price_median"),
        F.percentile_approx("log_size", 0.5, ACCURACY).alias("log_size_median"),
        F.array(*[F.count_if(F.col("hour") == h) for h in range(24)]).alias("_hours"),
    )
    spread = t.join(centre.select("stock_name", "price_median", "log_size_median"), "stock_name").groupBy(
        "stock_name"
    ).agg(
        F.percentile_approx(F.abs(F.col("price") - F.col("price_median")), 0.5, ACCURACY).alias("price_mad"),
        F.percentile_approx(F.abs(F.col("log_size") - F.col("log_size_median")), 0.5, ACCURACY).alias("log_size_mad"),
    )
    stats = centre.join(spread, "stock_name").withColumn("_timed", F.aggregate("_hours", F.lit(0).cast("long"), lambda a, x: a + x))
    in_hour = F.when(F.col("hour").isNotNull(), F.element_at("_hours", F.col("hour") + 1))
    scored = (
        t.join(stats, "stock_name", "left")
        .withColumn("price_score", _score("price"))
        .withColumn("size_score", F.coalesce(_score("log_size"), F.lit(MISSING_SCORE)))
        .withColumn("timing_score", -F.log10(in_hour / F.col("_timed")))
    )
    score = F.greatest("price_score", "size_score", "timing_score")
    return scored.select(
        *trades.columns, "price_score", "size_score", "timing_score",
        score.alias("anomaly_score"), F.coalesce(score > F.lit(threshold), F.lit(False)).alias("flagged"),
    )
