"""Licence notices in documents.

A sparse logistic regression over word n-grams tells which licence family a
paragraph names.  It learns from usual wordings and knows two further classes:
notices of a licence of no known family, and ordinary text.  Its threshold is set
on wordings that it has not seen.  A family stands only if the paragraph also holds
enough words of one of its names or texts.  All of it is built-in DataFrame and
Spark ML functions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.licence_texts import GRANTS, NAMES, ORDINARY, OTHER_GRANTS, OTHER_UNFAMILIAR_NAMES, PARAGRAPHS, UNFAMILIAR_NAMES

UNKNOWN = "unknown"
_ORDINARY = "ordinary"
#: Paragraphs that may hold a notice; all others are ordinary without a closer look.  Words may
#: stand on two lines, with comment marks between them.
MENTION = (r"(?i:licen[sc]|mulan\W?psl|\b(?:spdx|gnu|[al]?gpl(?:v?\d)?|mpl|epl|bsd|bsl-1|apache-2|cc0|cc\Wby|creative\W+commons|hereby\W+granted|redistributions?|free\W+software"
           r"|permission\W+notice|all\W+copyright|unencumbered|endorse\W+or\W+promote|as\Wis)\b)|\b(?:MIT|ISC|[Zz]lib)\b")
#: A paragraph ends at a line that ends a sentence, or before an empty line (comment marks
#: don't count).  Other line ends are taken for wrapping.
PARAGRAPH_END = r"(?<=[.!?:][)\"']?)[ \t\r]*\n|\n(?=[^\p{L}\p{N}\n]*(?:\n|$))"
#: Share of the words of a name or text that a paragraph must have.
MIN_OVERLAP = 0.6
#: Share of right families among unseen wordings above the threshold.
MIN_PRECISION = 0.99

#: Weight of an ordinary sentence in training: as each stands there once and a notice once
#: for every name, this makes text without telling words ordinary.
ORDINARY_WEIGHT = 25.0


def _words(text: str | Column) -> Column:
    plain = F.regexp_replace(F.lower(text), "licence", "license")
    return F.regexp_extract_all(plain, F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def _texts(spark: SparkSession, by_family: dict[str, tuple[str, ...]]) -> DataFrame:
    """Rows of ``family`` and ``text``."""
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family, texts in by_family.items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _notices(spark: SparkSession, grants: tuple[str, ...], unfamiliar: tuple[str, ...]) -> DataFrame:
    """Every sentence that grants a licence, with every name."""
    names = _texts(spark, {**NAMES, UNKNOWN: unfamiliar})
    return names.select("family", "text", F.explode(F.array(*map(F.lit, grants))).alias("grant")).select("family", F.replace("grant", F.lit("{}"), "text").alias("text"))


class LicenceModel:
    """The trained classifier and its threshold."""

    def __init__(self, pipeline: PipelineModel, families: list[str], threshold: float):
        self.pipeline, self.families, self.threshold = pipeline, families, threshold

    def predict(self, paragraphs: DataFrame) -> DataFrame:
        """Adds ``predicted``, its ``probability``, and how likely the paragraph is
        ``ordinary``, to rows with ``words``."""
        scores = vector_to_array("probability")
        best = F.array_max(F.transform(scores, lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
        names = F.array(*map(F.lit, self.families))
        scored = self.pipeline.transform(paragraphs).withColumn("best", best)
        return scored.select(*paragraphs.columns, F.get(names, F.col("best.i")).alias("predicted"), F.col("best.p").alias("probability"),
                             F.get(scores, F.lit(self.families.index(_ORDINARY))).alias("ordinary"))


def train_licence_model(spark: SparkSession) -> LicenceModel:
    """Fit on the usual wordings, then set the threshold on others: the lowest that
    makes ``MIN_PRECISION`` of the families right."""
    rows = _notices(spark, GRANTS, UNFAMILIAR_NAMES).union(_texts(spark, {**PARAGRAPHS, _ORDINARY: ORDINARY})).select("family", _words("text").alias("words")).coalesce(1).cache()  # about 1,500 rows
    grams = [NGram(n=n, inputCol="words", outputCol=f"grams{n}") for n in (2, 3)]
    join = SQLTransformer(statement="SELECT *, concat(words, grams2, grams3) AS grams FROM __THIS__")
    vectors = CountVectorizer(inputCol="grams", outputCol="features", binary=True, vocabSize=1 << 14, minDF=1)
    index = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    regression = LogisticRegression(regParam=0.0002, elasticNetParam=1.0, maxIter=40, family="multinomial", weightCol="weight")
    features = Pipeline(stages=[*grams, join, vectors]).fit(rows)
    weight = F.when(F.col("family") == _ORDINARY, ORDINARY_WEIGHT).otherwise(1.0)
    fitted = regression.fit(index.transform(features.transform(rows)).withColumn("weight", weight))
    rows.unpersist()
    model = LicenceModel(PipelineModel([*features.stages, fitted]), index.labels, 0.9)
    unseen = model.predict(_notices(spark, OTHER_GRANTS, OTHER_UNFAMILIAR_NAMES).select("family", _words("text").alias("words"))).filter(~F.col("predicted").isin(UNKNOWN, _ORDINARY))
    steps = [t / 20 for t in range(10, 18)]
    right = unseen.agg(*[F.avg(F.when(F.col("probability") >= t, (F.col("predicted") == F.col("family")).cast("int"))) for t in steps]).first()
    model.threshold = next((t for t, share in zip(steps, right, strict=True) if share is not None and share >= MIN_PRECISION), 0.9)
    return model


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns ``doc_id`` and ``notices``: an array, in order, of ``paragraph``
    (counted from 0), ``family`` (``unknown`` for a notice of no known family),
    ``probability`` that it is a notice of that kind, and ``overlap`` with the closest
    name or text of the family (null for ``unknown``).  A paragraph that names several
    licences gets the likeliest.  Null and empty texts have none; repeated rows get
    equal results; texts of any length are read whole; other columns are ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    first = F.struct(F.lit(-1).alias("paragraph"), F.expr("CAST(array() AS array<string>)").alias("words"))
    numbered = F.transform(F.split(F.coalesce("text", F.lit("")), PARAGRAPH_END), lambda p, i: F.struct(i.alias("paragraph"), p.alias("text")))
    mentions = F.transform(F.filter(numbered, lambda p: p["text"].rlike(MENTION)), lambda p: F.struct(p["paragraph"].alias("paragraph"), _words(p["text"]).alias("words")))
    # a first row without words keeps documents that have no notice
    paragraphs = rows.select("row", "doc_id", F.inline(F.when(F.col("text").rlike(MENTION), F.concat(F.array(first), mentions)).otherwise(F.array(first))))
    wordings = F.array(*[F.struct(F.lit(f).alias("of"), F.array(*[F.array_distinct(_words(F.lit(t))) for t in (*NAMES[f], *PARAGRAPHS.get(f, ()))]).alias("texts")) for f in NAMES])
    share = lambda text: F.size(F.array_intersect(text, F.col("words"))) / F.size(text)
    closest = F.array_max(F.flatten(F.transform(F.filter(wordings, lambda w: w["of"] == F.col("predicted")), lambda w: F.transform(w["texts"], share))))
    found = model.predict(paragraphs).withColumn("overlap", closest)
    sure = (F.col("probability") >= model.threshold) & (F.col("overlap") >= MIN_OVERLAP)
    known = F.struct("paragraph", F.col("predicted").alias("family"), "probability", "overlap")
    unknown = F.struct("paragraph", F.lit(UNKNOWN).alias("family"), (1 - F.col("ordinary")).alias("probability"), F.lit(None).cast("double").alias("overlap"))
    notice = F.when(F.col("paragraph") >= 0, F.when(sure, known).when(1 - F.col("ordinary") >= model.threshold, unknown))
    return found.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(notice)).alias("notices")).drop("row")
