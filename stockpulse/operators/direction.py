"""A model of whether a stock's next adjusted close will be up.

Features of a usable history entry are its last ``lags`` daily returns (its
own and those of the next older entries); the label is whether the next newer
usable entry's return is positive.  Spark ML's logistic regression is trained
on entries dated before a cutoff (the ``train_fraction`` quantile of dates)
and evaluated on the later, held-out entries.  The model then scores each
stock's newest entry; the output carries the held-out accuracy next to the
majority-class baseline, so the advice can be judged by its track record.

Features come from windows over each stock's history (bounded by one
response's list); training aggregates gradients across the cluster.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.operators.prices import daily_returns


ADVICE_SCHEMA = ("stock_name string, date bigint, prob_up double, advice string, heldout_accuracy double, "
                 "baseline_accuracy double, heldout_rows bigint")


def direction_features(history: DataFrame, lags: int = 5) -> DataFrame:
    """``stock_name, pos, date, r0..r{lags-1}, label``: lagged daily returns
    of each usable entry and whether the next newer return is positive
    (null for the newest entry)."""
    r = daily_returns(history)
    w = Window.partitionBy("stock_name").orderBy("pos")
    cols = [F.lead("daily_return", i).over(w).alias(f"r{i}") for i in range(lags)]
    newer = F.lag("daily_return", 1).over(w)
    out = r.select("stock_name", "pos", "date", *cols, F.when(newer.isNotNull(), (newer > 0).cast("double")).alias("label"))
    complete = F.lit(True)
    for i in range(lags):
        complete = complete & F.col(f"r{i}").isNotNull()
    return out.where(complete)


def next_day_direction(history: DataFrame, lags: int = 5, train_fraction: float = 0.8,
                       reg_param: float = 0.01) -> DataFrame:
    """Probability that each stock's next close is up, with the advice
    (``buy`` above one half, else ``sell``) and the model's held-out accuracy.
    Without any labelled entry there is no advice."""
    feats = direction_features(history, lags).cache()
    labelled = feats.where(F.col("label").isNotNull())
    cutoff = labelled.agg(F.percentile_approx("date", train_fraction)).first()[0]
    if cutoff is None:
        return history.sparkSession.createDataFrame([], ADVICE_SCHEMA)
    assembler = VectorAssembler(inputCols=[f"r{i}" for i in range(lags)], outputCol="features")
    train = assembler.transform(labelled.where(F.col("date") <= F.lit(cutoff)))
    test = assembler.transform(labelled.where(F.col("date") > F.lit(cutoff)))
    model = LogisticRegression(maxIter=100, regParam=reg_param, labelCol="label").fit(train)
    scored = model.transform(test)
    ev = scored.agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg("label").alias("up_share"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    accuracy = ev["accuracy"]
    baseline = None if ev["up_share"] is None else max(ev["up_share"], 1 - ev["up_share"])
    feats.unpersist()
    newest = feats.withColumn("_first", F.row_number().over(Window.partitionBy("stock_name").orderBy("pos"))).where(
        "_first = 1"
    )
    p_up = vector_to_array(F.col("probability"))[1]
    return model.transform(assembler.transform(newest)).select(
        "stock_name", "date",
        p_up.alias("prob_up"),
        F.when(p_up > 0.5, "buy").otherwise("sell").alias("advice"),
        F.lit(accuracy).cast("double").alias("heldout_accuracy"),
        F.lit(baseline).cast("double").alias("baseline_accuracy"),
        F.lit(ev["n"]).cast("long").alias("heldout_rows"),
    )
