"""Language identification with error-correcting output codes.

Each language has a codeword of bits, and each bit has its own binary
classifier over byte n-grams (log odds of how often the languages on either
side use them).  A text gets the language whose codeword agrees best with all
classifiers, so that some of them may err; bits that erred in training count
less.  Two codewords that fit about equally well mean an ambiguous text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.texts import LOWER, slices, text_column

#: Texts that the classifiers learn from: about so many per language, of at most so many characters.
TEXTS_PER_LANGUAGE = 400
MAX_TRAINING_CHARS = 20_000
UNDETERMINED = "und"
#: A text is ambiguous when the second-best language has more than this share of the best one's score.
AMBIGUOUS_SHARE = 0.5

_BUCKETS = 1 << 15
_BLOCK = 1 << 18
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


class LanguageModel(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    """One row of +1 and -1 per language."""
    weights: np.ndarray
    """Log odds of each n-gram bucket for each bit."""
    trust: np.ndarray
    """Weight of each bit in decoding."""


def codewords(n: int) -> np.ndarray:
    """Rows that differ in as many bits as possible: for up to seven languages every
    way to split them in two, beyond that random splits."""
    if n <= 7:
        rows = [(1, *rest) for rest in product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(rows or [(1,)], np.float32).T.reshape(n, -1)
    return np.random.default_rng(0).choice(np.array([-1, 1], np.float32), (n, 16 * n.bit_length()))


def _buckets(text: bytes) -> Iterator[np.ndarray]:
    """Hash buckets of a text's byte n-grams of length 2 to 4, in stretches."""
    data = LOWER[np.frombuffer(b" " + text + b"   ", np.uint8)].astype(np.uint32)
    for at in range(0, len(data) - 3, _BLOCK):
        part = data[at : at + _BLOCK + 3]
        two = part[:-3] << 8 | part[1:-2]
        three = two << 8 | part[2:-1]
        four = three << 8 | part[3:]
        for grams, seed in ((two, 0x9E3779B1), (three, 0x85EBCA6B), (four, 0xC2B2AE35)):
            yield grams * np.uint32(seed) >> np.uint32(17)


def margins(text: bytes, weights: np.ndarray) -> np.ndarray:
    """Mean log odds of a text for each bit."""
    total, n = np.zeros(weights.shape[1]), 0
    for grams in _buckets(text):
        total += np.bincount(grams, minlength=_BUCKETS) @ weights if len(grams) > _BUCKETS else weights[grams].sum(0)
        n += len(grams)
    return total / n


def fit(texts: list[bytes], languages: list[str]) -> LanguageModel:
    """Train one classifier per bit."""
    names = sorted(set(languages))
    of = np.array([names.index(x) for x in languages])
    counts = np.zeros((len(names), _BUCKETS))
    for language, text in zip(of, texts, strict=True):
        for grams in _buckets(text):
            counts[language] += np.bincount(grams, minlength=_BUCKETS)
    shares = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)
    codes = codewords(len(names))
    side = lambda bit, sign: np.log(shares[codes[:, bit] == sign].mean(0)) if (codes[:, bit] == sign).any() else 0
    weights = np.stack([side(b, 1) - side(b, -1) for b in range(codes.shape[1])], 1).astype(np.float32)
    right = np.mean([np.sign(margins(t, weights)) == codes[k] for k, t in zip(of, texts, strict=True)], 0)
    return LanguageModel(names, codes, weights, np.clip(2 * right - 1, 0.01, 1))


def identify(text: bytes | None, model: LanguageModel) -> tuple[str, float, bool]:
    """Language, score from 0 to 1, and whether another language fits about as well."""
    if not text or not model.languages or not (_ASCII_LETTER.search(text) or any(map(str.isalpha, text.decode()))):
        return UNDETERMINED, 0.0, False
    loss = np.logaddexp(0, -8 * model.codes * margins(text, model.weights)) @ model.trust / model.trust.sum()
    share = np.exp(4 * (loss.min() - loss))
    best = int(loss.argmin())
    second = np.delete(share, best).max(initial=0)
    return model.languages[best], float(1 / share.sum()), bool(second > AMBIGUOUS_SHARE)


def train_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a sample of ``labelled`` whose size doesn't grow with it.

    Different texts are drawn by their hash, whatever their length, order or number
    of copies.  Each is learned from up to its first ``MAX_TRAINING_CHARS`` characters.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang IS NOT NULL AND text <> ''")
    rows = rows.withColumn("hash", F.xxhash64("text"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.ones((0, 1)), np.zeros((_BUCKETS, 1)), np.ones(1))
    share = F.create_map(*[F.lit(x) for lang, n in sorted(counts.items()) for x in (lang, min(1.0, per_language / n))])
    chosen = rows.filter(F.pmod(F.xxhash64("hash"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    sample = chosen.groupBy("lang", "hash").agg(F.min(F.substring("text", 1, MAX_TRAINING_CHARS)).alias("text")).orderBy("lang", "hash").collect()
    return fit([r["text"].encode() for r in sample], [r["lang"] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` of every document.

    A text that is null or has no letters is ``und`` with score 0, as is every
    text if nothing could be learned.  Only the text matters: repeated rows get
    equal results, and other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            languages, scores, ambiguous = zip(*[identify(text, model) for text in text_column(batch, "text")], strict=True)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages), pa.array(scores), pa.array(ambiguous)], names=["doc_id", "lang_pred", "score", "ambiguous"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double, ambiguous boolean")
