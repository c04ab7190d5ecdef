"""Judges urls by host and path rules through a cascade of Bloom filters.

Every rule is a key: a host and the beginning of a path. A url falls under a
rule if one of its own keys, made of its host's parents and of its path's
beginnings of the rules' lengths, is listed. Each verdict has a cascade that
answers that without a join: its first filter holds the verdict's keys, the second
those other keys of the corpus that the first lets through by mistake, the third
the listed keys that the second lets through, and so on until no mistake is
left. Over the keys it was built for, all keys of the corpus, its answers are
exact. A url's longest listed key is its rule, and the cascade that lists it is the verdict.

The first filter spends more bits on a key the more keys the corpus has, so that
about as many mistakes are left as there are rules. Filters thus grow with the
number of rules, and with the corpus only by its logarithm.

Defined cases: a null url or one without ``://`` has an empty host and path and
falls under no rule; repeated rows are judged once each; other columns are
ignored; without rules every url is allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.sources.storage import checkpointed

#: Bits for each key of a filter but the first.
BITS_PER_KEY = 12
#: A filter with so many hashes for each bit of a key makes the fewest mistakes.
HASHES_PER_BIT = log(2)


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a url."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    end = min((i for c in "/?#" if (i := rest.find(c)) >= 0), default=len(rest))
    host = rest[:end].encode().lower().decode()
    path = rest[end:].split("?", 1)[0].split("#", 1)[0]
    return host, path


def url_keys(host: str, path: str, longest: int, lengths: list[int]) -> Iterator[tuple[str, str]]:
    """The host and its parents of up to ``longest`` characters, each with the
    path's beginnings of the given lengths."""
    if len(host) > longest:
        dot = host.find(".", len(host) - longest - 1)
        host = host[dot + 1:] if dot >= 0 else ""
    while host:
        for n in lengths:
            if len(path) >= n:
                yield host, path[:n]
        host = host.partition(".")[2]


def key_hash(host: str, path: str) -> tuple[int, int]:
    """Two independent 64-bit hashes as signed numbers; they stand for the key."""
    both = xxhash.xxh3_128_intdigest(f"{host}\n{path}".encode())
    return (both >> 64) - (1 << 63), (both & (1 << 64) - 1) - (1 << 63)


@dataclass
class Level:
    bits: np.ndarray
    number: int
    hashes: int

    def places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The bits of each key, other ones on each level."""
        steps = np.arange(1, 1 + self.hashes, dtype=np.uint64) + np.uint64(self.number << 8)
        x = first.view(np.uint64)[:, None] + steps * (second.view(np.uint64)[:, None] | np.uint64(1))
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return (x >> np.uint64(20)) % np.uint64(len(self.bits))

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.bits[self.places(first, second)].all(axis=1)


def listed(levels: list[Level], first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether each key is listed: the first level that lacks it tells."""
    answer = np.full(len(first), len(levels) % 2 == 1)
    open_ = np.ones(len(first), bool)
    for n, level in enumerate(levels):
        lacks = open_ & ~level.holds(first, second)
        answer[lacks] = n % 2 == 1
        open_ &= ~lacks
    return answer


def level_of(keys: DataFrame, number: int, bits_per_key: float = BITS_PER_KEY) -> Level:
    """A filter over ``keys`` (first, second)."""
    empty = Level(np.zeros(max(64, ceil(bits_per_key * keys.count())), bool), number, max(1, round(bits_per_key * HASHES_PER_BIT)))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = empty.places(*(c.to_numpy() for c in batch.columns))
            yield pa.record_batch([pa.array(np.unique(found).astype(np.int64))], ["place"])

    # A few places for each listed key or mistake.
    at = keys.select("first", "second").mapInArrow(places, "place long").distinct().toArrow()
    empty.bits[at.column(0).to_numpy()] = True
    return empty


def cascade(universe: DataFrame, rules: DataFrame) -> list[Level]:
    """The levels that tell the keys of ``rules`` from all others of
    ``universe`` (both first, second, each key once)."""
    inside, outside, levels = rules, universe.join(F.broadcast(rules), ["first", "second"], "left_anti"), []
    # A bit more for each key leaves 0.62 of the mistakes; these leave no more than there are rules.
    bits = 1 + log(max(1, universe.count() / max(1, rules.count()))) / log(2) ** 2
    while True:
        levels.append(level_of(inside, len(levels), BITS_PER_KEY if levels else bits))
        last = levels[-1]

        def passed(batches: Iterator[pa.RecordBatch], last: Level = last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(last.holds(*(c.to_numpy() for c in batch.columns))))

        mistakes = checkpointed(outside.mapInArrow(passed, "first long, second long"))
        if mistakes.isEmpty():
            return levels
        inside, outside = mistakes, inside


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """page_id, host, path, rule (the longest that fits, else null) and verdict
    of every row of ``pages`` (page_id, url)."""
    spark = pages.sparkSession
    lengths = sorted({len(r.path) for r in rules})
    longest = max((len(r.host) for r in rules), default=0)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {k for url in batch.column(0).to_pylist() for k in url_keys(*split_url(url), longest, lengths)}
            hashes = np.array([key_hash(*k) for k in found], np.int64).reshape(-1, 2)
            yield pa.record_batch([pa.array(hashes[:, 0]), pa.array(hashes[:, 1])], ["first", "second"])

    schema = "first long, second long"
    universe = checkpointed(pages.select("url").mapInArrow(keys, schema).distinct()) if rules else None
    cascades = {}
    for verdict in sorted({r.verdict for r in rules}):
        own = {key_hash(r.host, r.path) for r in rules if r.verdict == verdict}
        cascades[verdict] = [(x.bits, x.number, x.hashes) for x in cascade(universe, spark.createDataFrame(sorted(own), schema))]
    shared = spark.sparkContext.broadcast(cascades)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascades = {verdict: [Level(*x) for x in levels] for verdict, levels in shared.value.items()}
        for batch in batches:
            split = [split_url(u) for u in batch.column(1).to_pylist()]
            # Each url's keys from the shortest rule to the longest, so that the last one listed decides.
            pairs = [(i, k) for i, s in enumerate(split)
                     for k in sorted(url_keys(*s, longest, lengths), key=lambda k: (len(k[0]) + len(k[1]), len(k[0])))]
            first, second = np.array([key_hash(*k) for _, k in pairs], np.int64).reshape(-1, 2).T.copy()
            best: dict[int, tuple[int, str]] = {}
            for verdict, levels in cascades.items():
                for at in np.flatnonzero(listed(levels, first, second)).tolist():
                    i = pairs[at][0]
                    best[i] = max(best.get(i, (-1, "")), (at, verdict))
            found = [best.get(i) for i in range(len(split))]
            yield pa.record_batch([batch.column(0), *(pa.array(c, pa.string()) for c in (
                [h for h, _ in split], [p for _, p in split], ["".join(pairs[f[0]][1]) if f else None for f in found],
                [f[1] if f else default for f in found]))], ["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), "url").mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string")
