"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and the beginnings of its words, so that
inflected and compound forms share what is learned of their stem. Terms are
hashed to a fixed number of buckets. The machine adds a weight for each bucket
and, for each pair of buckets, the product of their factor vectors: words that
are harmless alone but not together, such as an insult beside the name of a
group, raise the score as a pair.

The model is trained by numpy on a bounded sample of labelled rows; whole
texts are scored, in the input's own partitions, without a shuffle.

Defined cases: a null or empty text has no terms and gets the score of the
bias; repeated rows get equal scores; a document labelled twice counts as toxic
if any label says so; null labels are left out; without labels of both kinds
every score is the share of toxic labels (0 if there are none).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6)
BUCKETS = 1 << 20
FACTORS = 4
#: Labelled rows the model learns from, at most; they are those with the smallest hashes.
MAX_TRAINING_ROWS = 12_000
#: The model keeps buckets found in this many training texts or more, whose
#: share of toxic texts lies this many standard errors from the others'.
MIN_TEXTS, MIN_ERRORS = 3, 4.0
#: It also keeps buckets that tell beside a kept one; chance adds one in about exp(3) trainings.
MIN_PAIR_EVIDENCE = 3.0


def term_buckets(text: str | None) -> np.ndarray:
    """The distinct buckets of a whole text's terms."""
    words = set(WORD.findall((text or "").lower()))
    terms = {w[:n] for n in STEMS for w in words if len(w) > n}
    found = {crc32(w.encode()) % BUCKETS for w in words}
    found.update(crc32(b"^" + t.encode()) % BUCKETS for t in terms)
    return np.fromiter(found, np.int64, len(found))


@dataclass
class FactorizationMachine:
    """slot: each bucket's row in weights and factors; row 0 (all zero) is for
    buckets the model doesn't know."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, rows: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Log odds of texts whose rows lie one after another from ``begins``."""
        sums = lambda x: np.add.reduceat(x, begins, axis=0)
        v = self.factors[rows]
        return self.bias + sums(self.weights[rows]) + 0.5 * (sums(v) ** 2 - sums(v * v)).sum(1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        # Each text begins with the unknown bucket's row, so none is empty.
        rows = [np.r_[0, self.slot[term_buckets(t)]] for t in texts]
        begins = np.cumsum([0] + [len(r) for r in rows[:-1]])
        return sigmoid(self.margin(np.concatenate(rows), begins))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def telling_buckets(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Buckets whose presence goes with the label, by a two-sample test of shares."""
    count = lambda label: np.bincount(np.concatenate([t for t, y in zip(texts, toxic) if y == label]), minlength=BUCKETS)
    bad, good = count(1), count(0)
    n_bad = toxic.sum()
    n_good = len(toxic) - n_bad
    share = (bad + good + 1) / (len(toxic) + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good))
    return np.flatnonzero((bad + good >= MIN_TEXTS) & (np.abs(bad / n_bad - good / n_good) >= MIN_ERRORS * error))


def paired_buckets(texts: list[np.ndarray], toxic: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Buckets that tell beside one of ``known``: among the texts with that one,
    those that hold both are toxic more often or less often than chance explains,
    given how many pairs are compared."""
    frequent = np.flatnonzero(np.bincount(np.concatenate(texts), minlength=BUCKETS) >= MIN_TEXTS)
    size = len(frequent)
    slot = np.full(BUCKETS, size)
    slot[frequent] = np.arange(size)
    rows = [slot[t] for t in texts]
    holders: dict[int, list[int]] = {k: [] for k in known.tolist()}
    for i, t in enumerate(texts):
        for k in t[np.isin(t, known)].tolist():
            holders[k].append(i)
    limit = np.log(max(1, len(known) * size)) + MIN_PAIR_EVIDENCE
    found = np.zeros(size, bool)
    # A word and its beginnings often have the same texts, which are counted once.
    for held in {tuple(h) for h in holders.values()}:
        bad, good = (np.bincount(np.concatenate([rows[i] for i in held if toxic[i] == y] or [slot[:0]]), minlength=size + 1)[:size]
                     for y in (1, 0))
        at = np.flatnonzero(bad + good >= MIN_TEXTS)
        bad, good = bad[at], good[at]
        usual = (toxic[list(held)].sum() + 0.5) / (len(held) + 1)
        both = bad + good
        # Chernoff's bound: chance gives such a share with a probability of exp(-evidence) at most.
        evidence = bad * np.log(np.maximum(bad, 1) / both / usual) + good * np.log(np.maximum(good, 1) / both / (1 - usual))
        found[at[evidence >= limit]] = True
    return frequent[found]


def train(texts: list[np.ndarray], toxic: np.ndarray, epochs: int = 12, batch: int = 256,
          rate: float = 0.02, decay: float = 1e-3, seed: int = 0) -> FactorizationMachine:
    """Fits the machine to texts given as buckets, by Adam on the log loss."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    slot = np.zeros(BUCKETS, np.int32)
    if not 0 < share < 1:
        bias = -40.0 if not share else 40.0
        return FactorizationMachine(slot, bias, np.zeros(1), np.zeros((1, FACTORS)))
    known = telling_buckets(texts, toxic)
    known = np.union1d(known, paired_buckets(texts, toxic, known))
    slot[known] = 1 + np.arange(len(known))
    rng = np.random.default_rng(seed)
    size = len(known) + 1
    table = np.zeros((size, 1 + FACTORS))
    table[1:, 1:] = rng.normal(0, 0.01, (len(known), FACTORS))
    model = FactorizationMachine(slot, float(np.log(share / (1 - share))), table[:, 0], table[:, 1:])
    rows = [np.r_[0, (r := slot[t])[r > 0]] for t in texts]
    first, second, step = np.zeros_like(table), np.zeros_like(table), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            lengths = np.array([len(rows[i]) for i in part])
            flat, begins = np.concatenate([rows[i] for i in part]), np.r_[0, np.cumsum(lengths)[:-1]]
            error = (sigmoid(model.margin(flat, begins)) - toxic[part]) / len(part)
            spread = np.repeat(error, lengths)
            v = model.factors[flat]
            others = np.repeat(np.add.reduceat(v, begins, axis=0), lengths, axis=0) - v
            slope = np.stack([np.bincount(flat, g, size) for g in (spread, *(spread[:, None] * others).T)], axis=1)
            slope += decay * table / len(part)
            slope[0] = 0
            step += 1
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            table -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
            model.bias -= rate * error.sum()
    return model


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Learns from at most ``max_rows`` rows of ``labels`` (doc_id, toxic)
    and the whole texts of ``docs`` (doc_id, text) they name."""
    chosen = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [term_buckets(t.as_py()).astype(np.int32).tobytes() for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["toxic", "buckets"])

    # The rows to join are at most max_rows pairs of numbers.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("toxic").cast("int"), "text")
            .mapInArrow(terms, "toxic int, buckets binary").toArrow())
    return train([np.frombuffer(b.as_py(), np.int32) for b in rows.column(1)], rows.column(0).to_numpy().astype(float))


def score_documents(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FactorizationMachine(*shared.value)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(model.score(batch.column(1).to_pylist()))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5) -> DataFrame:
    """``docs`` with all its columns, without the rows that score at least ``threshold``."""
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FactorizationMachine(*shared.value)
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(text).to_pylist()) < threshold))

    return docs.mapInArrow(run, docs.schema)
