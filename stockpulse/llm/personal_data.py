"""Personal data in texts, labelled consistently across each document.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their
usual form.  The same number often returns in another form (without its plus
sign, with dots for spaces), which no pattern accepts without false alarms.  A
skip-chain conditional random field decides those: mentions are its nodes,
neighbours in the text form a chain, and mentions that repeat or resemble each
other, however far apart, share a potential.  Loopy message passing spreads the
patterns' labels over these links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.rows import about
from stockpulse.llm.texts import slices

KINDS = ("email", "ip", "card", "phone")
#: About so many texts teach the field its weights; longer ones are left out.
TRAINING_TEXTS = 1500
MAX_TRAINING_CHARS = 20_000
#: A mention that no pattern accepts is labelled only when another resembles it and the field is this sure.
MIN_PROBABILITY = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
#: Numbers with all that may stand inside them; every number pattern matches within one region.
_REGION = re.compile(r"[0-9+][0-9 ().+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9])*+")
_AT_WORD = re.compile(r"@[^\s@]{1,64}")
_DIGIT = re.compile(r"[0-9]")


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            start = at
            while start > done and text[start - 1] in _LOCAL:
                start -= 1
            if start < at:
                done = domain.end()
                yield Span(start, 0, done)
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find: leftmost, not overlapping within a kind."""
    spans = list(_emails(text))
    for region in _REGION.finditer(text):
        start, end = region.span()
        if end - start < 7:
            continue
        spans += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text, start, end) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        spans += [Span(m.start(), 2, m.end()) for m in _CARD.finditer(text, start, end) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
        spans += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text, start, end) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


class Mentions(NamedTuple):
    """Nodes of one document's field."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    labels: np.ndarray
    """0 where no pattern matches, else 1 + the kind."""
    chain: list[tuple[int, int]]
    skips: list[tuple[int, int]]


_N_FEATURES = 16


def _features(text: str, digits: str) -> list[float]:
    n = len(digits)
    of_length = [n < 7, n in (7, 8), n == 9, n in (10, 11), n == 12, 12 < n < 16, n == 16, 16 < n < 20, n >= 20]
    octets = text.split(".")
    return [1, "@" in text, *of_length, len(octets) == 4 and all(o.isdigit() and len(o) < 4 and int(o) < 256 for o in octets), text.startswith("+"), "(" in text, n == len(text), 11 < n < 20 and _luhn(digits)]


def mentions(text: str, spans: list[Span]) -> Mentions:
    """Everything in a text that may be personal data, and what is linked with what."""
    found = [(s.start, s.end, 1 + s.kind) for s in spans]
    taken = iter([*spans, Span(len(text) + 1, 0, len(text) + 1)])
    span = next(taken)
    for region in _REGION.finditer(text):
        for m in _MENTION.finditer(text, *region.span()):
            while span.end <= m.start():
                span = next(taken)
            if span.start >= m.end() and m.end() - m.start() > 6:
                found.append((m.start(), m.end(), 0))
    found.sort()
    features, last, skips = [], {}, []
    for i, (start, end, _) in enumerate(found):
        part = text[start:end]
        digits = _digits(part)
        features.append(_features(part, digits))
        # repeated mentions have the same digits (or address), similar ones the same last nine
        keys = {part.lower()} if "@" in part else {digits, digits[-9:]} if len(digits) > 6 else ()
        for j in {last[k] for k in keys if k in last}:
            skips.append((j, i))
        last.update(dict.fromkeys(keys, i))
    chain = [(i, i + 1) for i in range(len(found) - 1)]
    return Mentions([f[:2] for f in found], np.array(features, np.float64).reshape(-1, _N_FEATURES), np.array([f[2] for f in found], np.int64), chain, skips)


class Field(NamedTuple):
    """Weights of the random field."""

    nodes: np.ndarray
    chain: np.ndarray
    skips: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def fit_field(documents: list[Mentions], rounds: int = 300) -> Field:
    """Maximise the pseudo-likelihood: each label given its own features and its
    neighbours' labels.  Every mention counts once more without its features, so
    that the links learn to carry a label by themselves."""
    k = len(KINDS) + 1
    rows, labels = [np.zeros((0, _N_FEATURES + 2 * k))], [np.zeros(0, np.int64)]
    for d in documents:
        near = np.zeros((2, len(d.labels), k))
        for kind, edges in enumerate((d.chain, d.skips)):
            for i, j in edges:
                near[kind, i, d.labels[j]] += 1
                near[kind, j, d.labels[i]] += 1
        bare = np.zeros_like(d.features)
        bare[:, 0] = 1
        has_skip = near[1].any(1)
        rows += [np.hstack([d.features, *near]), np.hstack([bare, *near])[has_skip]]
        labels += [d.labels, d.labels[has_skip]]
    x, y = np.vstack(rows), np.eye(k)[np.concatenate(labels)]
    weights, speed = np.zeros((x.shape[1], k)), np.zeros((x.shape[1], k))
    for _ in range(rounds if len(x) else 0):
        gradient = x.T @ (y - _softmax(x @ weights)) / len(x) - 1e-4 * weights
        speed = 0.9 * speed + gradient
        weights += speed
    chain, skips = weights[_N_FEATURES : _N_FEATURES + k], weights[_N_FEATURES + k :]
    return Field(weights[:_N_FEATURES], (chain + chain.T) / 2, (skips + skips.T) / 2)


def label_probabilities(documents: list[Mentions], field: Field, rounds: int = 10) -> np.ndarray:
    """Label probabilities of all mentions, by loopy message passing over all
    documents at once.  Labels that a pattern gave are fixed."""
    offsets = np.cumsum([0, *[len(d.labels) for d in documents]])
    labels = np.concatenate([d.labels for d in documents])
    scores = np.vstack([d.features for d in documents]) @ field.nodes
    scores[labels > 0] = 30 * np.eye(len(KINDS) + 1)[labels[labels > 0]]
    edges = [(i + at, j + at, kind) for at, d in zip(offsets, documents, strict=False) for kind, pairs in enumerate((d.chain, d.skips)) for i, j in pairs]
    if not edges:
        return _softmax(scores)
    a, b, kind = np.array(edges).T
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    potential = np.stack([field.chain, field.skips])[np.concatenate([kind, kind])]
    back = np.roll(np.arange(len(source)), len(a))  # the same edge, the other way
    messages = np.zeros((len(source), scores.shape[1]))
    for _ in range(rounds):
        belief = scores.copy()
        np.add.at(belief, target, messages)
        out = belief[source] - messages[back]
        new = np.logaddexp.reduce(out[:, :, None] + potential, axis=1)
        messages = (messages + new - new.max(1, keepdims=True)) / 2  # damped, so that loops settle
    belief = scores.copy()
    np.add.at(belief, target, messages)
    return _softmax(belief)


def train_field(docs: DataFrame, text_col: str = "text", n_texts: int = TRAINING_TEXTS) -> Field:
    """Learn the weights from a bounded sample, labelled by the patterns."""
    texts = docs.select(F.col(text_col).alias("text")).filter((F.length("text") <= MAX_TRAINING_CHARS) & F.col("text").rlike("[0-9]{3}"))
    sample = [r["text"] for r in about(texts, n_texts).collect()]
    return fit_field([mentions(t, pattern_spans(t)) for t in sample])


def find_personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every whole text, in characters.

    Returns ``doc_id``, ``found`` (what the patterns find) and ``added`` (what
    the random field adds), both arrays of ``start``, ``kind`` and ``end`` in
    order.  Added spans overlap no others.  Null and empty texts have none;
    repeated rows get equal results; other columns are ignored.
    """
    span = "array<struct<start: bigint, kind: string, end: bigint>>"
    arrow = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    as_rows = lambda spans: [{"start": s.start, "kind": KINDS[s.kind], "end": s.end} for s in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, nodes = [], []
            for text in batch.column("text").to_pylist():
                found.append(pattern_spans(text or ""))
                nodes.append(mentions(text or "", found[-1]))
            sure = label_probabilities(nodes, field)
            best, at, added = sure.argmax(1), 0, []
            for d in nodes:
                alike = {i + at for pair in d.skips for i in pair}
                new = [i for i in sorted(alike) if not d.labels[i - at] and best[i] and sure[i, best[i]] >= MIN_PROBABILITY]
                added.append([Span(d.spans[i - at][0], int(best[i]) - 1, d.spans[i - at][1]) for i in new])
                at += len(d.spans)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(as_rows, found), arrow), pa.array(map(as_rows, added), arrow)], names=["doc_id", "found", "added"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, f"doc_id bigint, found {span}, added {span}")
