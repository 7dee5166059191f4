"""Quality rules kept as a ledger of bits.

Every rule is evaluated once per document.  The ledger stores the measurements
and one failure bit per rule, so that a policy is only a choice of bits:
changing it, comparing versions or measuring what one rule adds needs no second
look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.texts import shingle_hashes, slices, text_column, word_hashes

#: Bit k of ``failures`` is set when rule k fails.
RULES = ("too_few_words", "repeated_words", "many_symbols", "mostly_capitals", "repeated_lines")
#: Rules that reject a document, by policy version.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "2": ("too_few_words", "repeated_words", "many_symbols", "mostly_capitals"),
    "2-strict": RULES,
}
CURRENT_POLICY = "2"

#: ``n_upper`` counts capitals, ``n_lower`` all other letters.
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower")
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SPACES = np.array([9, 10, 11, 12, 13, 32])
_ASCII = bytes(range(128))


@cache
def _letter_kinds() -> np.ndarray:
    """By code point: 1 for a capital, 2 for any other letter; no letters stand behind the table."""
    return np.array([1 if c.isupper() else 2 * c.isalpha() for c in map(chr, range(0x40000))], np.uint8)


def _letters(text: bytes, of: np.ndarray) -> tuple[int, int]:
    """Capitals and other letters of all scripts; those of scripts without capitals are other letters."""
    upper, other = int(of[65:91].sum()), int(of[97:123].sum())
    if of[128:].any():
        codes = np.frombuffer(text.translate(None, _ASCII).decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        kinds = np.bincount(_letter_kinds()[np.minimum(codes, 0x3FFFF)], minlength=3)
        upper, other = upper + int(kinds[1]), other + int(kinds[2])
    return upper, other


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of the ledger's columns."""
    of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = word_hashes(text)
    windows = shingle_hashes(words, 3) if len(words) >= 3 else words[:0]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    repeated = 0
    if len(twice):
        starts = np.isin(windows, twice)
        covered = np.zeros(len(words), bool)
        for k in range(3):
            covered[k : k + len(starts)] |= starts
        repeated = int(covered.sum())
    lines = text.split(b"\n")
    again = 0
    if len(set(lines)) < len(lines):
        filled = [line for line in lines if line.strip()]
        again = len(filled) - len(set(filled))
    code_points = len(text) - int(of[128:192].sum())
    return (len(words), code_points - int(of[_SPACES].sum()), int(of[_SYMBOLS].sum()), again, repeated, len(lines), *_letters(text, of))


def _failures() -> Column:
    """The failure bits, from the measurements."""
    fails = (
        F.col("n_words") < 50,
        100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        10 * F.col("n_symbols") > F.col("n_words"),
        F.col("n_upper") > F.col("n_lower"),
        10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
    )
    bits = [F.when(rule, F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(fails)]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total.cast("long")


def rule_ledger(docs: DataFrame, keep: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failure bits of every document.

    Returns ``doc_id``, the measurements and ``failures``; with ``keep``, those
    columns of ``docs`` stand in place of ``doc_id``, in a struct named ``doc``.
    A null text has no words.  Repeated rows are measured each, an empty table
    gives no rows, and other columns are ignored.
    """
    first = F.struct(*keep).alias("doc") if keep is not None else F.col(id_col).cast("bigint").alias("doc_id")
    rows = docs.select(first, F.col(text_col).alias("text"))

    def ledger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            columns = np.array([measure(text or b"") for text in text_column(batch, "text")], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns.T.copy())], names=[batch.schema.names[0], *_MEASURES])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(ledger, f"{rows.columns[0]} {kind}, " + ", ".join(f"{m} bigint" for m in _MEASURES)).withColumn("failures", _failures())


def bits_of(policy: str) -> int:
    """The failure bits that reject a document under a policy."""
    return sum(1 << RULES.index(rule) for rule in POLICIES[policy])


def passes(policy: str = CURRENT_POLICY) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(bits_of(policy))) == 0


def ablate(ledger: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that it
    alone rejects (the policy without it would keep them)."""
    failed = F.col("failures").bitwiseAND(F.lit(bits_of(policy)))
    counts = []
    for rule in POLICIES[policy]:
        bit = 1 << RULES.index(rule)
        counts += [F.count_if(failed.bitwiseAND(F.lit(bit)) != 0).alias(rule), F.count_if(failed == bit).alias(f"{rule}_only")]
    rows = [F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("n_failed"), F.col(f"{rule}_only").alias("n_only")) for rule in POLICIES[policy]]
    return ledger.agg(*counts).select(F.inline(F.array(*rows)))


def keep_passing(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass a policy, with their columns unchanged."""
    return rule_ledger(docs, keep=docs.columns).filter(passes(policy)).select("doc.*")
