"""Near-duplicate documents by MinHash bands, odd sketches and exact word sets.

A document stands for its set of distinct word shingles. Two documents are
linked if their sets' overlap reaches a share of their union. Links are found
in three steps:

1. A set's MinHash values, taken in bands, deal it to buckets. Two sets at the
   least similarity miss each other in all bands once in a hundred million times.
2. The same values are folded into an odd sketch, a bitmap that holds the parity
   of how many of them fall on each bit. The bits in which two sketches differ
   tell how many samples differ. Only members of a bucket whose sketches allow
   a link are joined, and what is joined forms clusters.
3. In each cluster the full sets, made again from the texts, settle which
   documents are linked.

Equal sets are compared once, however many copies there are. A bucket or
cluster passes on just enough links to connect what it links, never all pairs.
One that is too large for a task is cut into parts, and every two parts meet in a
task of their own.

Defined cases: texts without words (null, empty, blank) have an empty set and
are linked with nothing; fewer words than a shingle make one shingle; a row
without an id is linked only with equal sets; repeated rows are judged once
each; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.operators.components import connected_components
from goldleaf.sources.storage import checkpointed

SHINGLE = 3
#: Least overlap of two linked sets, in percent of their union.
LEAST_PERCENT = 85
BANDS, BAND_SIZE = 32, 5
SAMPLES = BANDS * BAND_SIZE
SKETCH_BITS = 512
#: What one task compares at most: members of a bucket, shingles of a cluster.
BUCKET_MEMBERS, CLUSTER_SHINGLES = 16_384, 4_000_000
#: Shingles hashed together, which bounds a long text's memory.
TOGETHER = 2048

RANDOM = np.random.default_rng(12)
FACTORS = RANDOM.integers(0, 1 << 31, (SAMPLES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
MASKS = RANDOM.integers(0, 1 << 32, (SAMPLES, 1), dtype=np.uint32)
MIXERS = RANDOM.integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The hashes of a text's distinct shingles in order; A-Z count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64))


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    least, short = np.full(SAMPLES, 0xFFFFFFFF, np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), TOGETHER):
        np.minimum(least, ((short[i:i + TOGETHER] * FACTORS) ^ MASKS).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One bucket for each band of MinHash values."""
    mixed = (least.astype(np.uint64) + np.uint64(1)) * MIXERS
    keys = (mixed ^ (mixed >> np.uint64(29))).reshape(BANDS, BAND_SIZE).sum(axis=1, dtype=np.uint64)
    return keys * MIXERS[:BANDS]


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """The parity of how many MinHash values fall on each bit."""
    places = ((least.astype(np.uint64) + np.uint64(1)) * MIXERS) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1)


def most_differing_bits(percent: int) -> float:
    """How many bits the sketches of linked sets differ in, at most: six
    standard deviations above the mean at the least similarity."""
    share = percent / 100
    samples = 2 * (SAMPLES * (1 - share) + 6 * np.sqrt(SAMPLES * share * (1 - share)))
    bits = SKETCH_BITS / 2 * (1 - np.exp(-2 * samples / SKETCH_BITS))
    return min(samples, bits + np.sqrt(bits))


SETS = "doc_id long, n_shingles long, content binary, bands binary, sketch binary"


def sketched(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """Each row's set: its size, a digest of its content, its buckets and its sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), size)
                if len(found):
                    least = minhashes(found)
                    rows.append((len(found), digest(found), band_keys(least).tobytes(), odd_sketch(least).tobytes()))
                else:
                    rows.append((0, None, None, None))
            types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], [c.split()[0] for c in SETS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SETS)


def digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def in_parts(rows: DataFrame, group: str, weight: F.Column, most: int) -> DataFrame:
    """``rows`` of groups of two or more with their ``part``, dealt and sorted
    by group and part. A group heavier than ``most`` is cut into shares, and a
    part holds two of them, so that any two rows meet in some part."""
    sizes = (rows.groupBy(group).agg(F.count("*").alias("members"), F.ceil(F.sum(weight) * 2 / most).cast("int").alias("shares"))
             .filter("members > 1").drop("members"))
    own = F.pmod(F.xxhash64("content"), F.col("shares")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("shares") - 1), lambda i: i != own)
    parts = F.transform(others, lambda i: F.least(i, own).cast("long") * F.col("shares") + F.greatest(i, own))
    part = F.explode(F.when(F.col("shares") > 2, parts).otherwise(F.array(F.lit(0).cast("long"))))
    return rows.join(sizes, group).withColumn("part", part).drop("shares").repartition(group, "part").sortWithinPartitions(group, "part")


def spanning_links(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect the linked ones of ``size`` members: each is compared
    with those that no earlier one has reached. ``near(i, left)`` tells which of ``left`` are linked with i."""
    left = np.arange(size)
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            at = reached.pop()
            linked = near(at, left)
            found, left = left[linked], left[~linked]
            reached.extend(found.tolist())
            yield from ((at, int(i)) for i in found)


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list]]:
    """The further columns of each run of rows that agree in the first two."""
    current, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:2] != current and rows:
                yield [list(c) for c in zip(*rows)]
                rows = []
            current = row[:2]
            rows.append(row[2:])
    if rows:
        yield [list(c) for c in zip(*rows)]


LINKS = "a binary, b binary"


def links_of(compare: Callable[..., Iterator[tuple[bytes, bytes]]]) -> Callable:
    """Applies ``compare`` to each group of sorted rows and passes on its links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[bytes, bytes]] = []
        for columns in groups(batches):
            links.extend(compare(*columns))
            if len(links) > 10_000:
                yield link_batch(links)
                links = []
        yield link_batch(links)

    return run


def link_batch(links: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[i] for x in links], pa.binary()) for i in (0, 1)], ["a", "b"])


def possible_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between contents that share a bucket and whose sketches allow a link."""
    limit = most_differing_bits(percent)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64)
            yield pa.record_batch([pa.array(keys), batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))], ["bucket", "content"])

    def compare(contents: list[bytes], sketches: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
        near = lambda i, left: np.bitwise_count(bits[left] ^ bits[i]).sum(axis=1) <= limit
        return ((contents[a], contents[b]) for a, b in spanning_links(len(contents), near))

    buckets = checkpointed(sets.select("content", "bands").mapInArrow(spread, "bucket long, content binary"))
    shared = buckets.groupBy("bucket").count().filter("count > 1").select("bucket")
    members = buckets.join(shared, "bucket").join(sets.select("content", "sketch"), "content")
    return (in_parts(checkpointed(members), "bucket", F.lit(1), BUCKET_MEMBERS).select("bucket", "part", "content", "sketch")
            .mapInArrow(links_of(compare), LINKS).distinct())


def confirmed_links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, percent: int, size: int) -> DataFrame:
    """Links (a, b) of each cluster (node, root) by the full sets of its contents."""

    def compare(contents: list[bytes], texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        full = {}
        for content, text in zip(contents, texts):
            found = shingle_set(text, size)
            if digest(found) == content:  # not another text under the same id
                full[content] = found
        names, members = list(full), list(full.values())
        sizes = np.array([len(m) for m in members])
        _, flat = np.unique(np.concatenate(members), return_inverse=True)
        ends = np.cumsum(sizes)
        held = np.zeros(flat.max() + 1, np.int32)
        # The shingles of those that are left, packed anew whenever half of them are gone.
        packed = [np.arange(len(members)), flat]

        def near(i: int, left: np.ndarray) -> np.ndarray:
            if 2 * len(left) < len(packed[0]):
                stay = np.isin(packed[0], left)
                packed[:] = packed[0][stay], packed[1][np.repeat(stay, sizes[packed[0]])]
            who, shingles = packed
            own = flat[ends[i] - sizes[i]:ends[i]]
            held[own] = 1
            common = np.add.reduceat(held[shingles], np.cumsum(sizes[who]) - sizes[who])[np.searchsorted(who, left)]
            held[own] = 0
            return 100 * common >= percent * (sizes[i] + sizes[left] - common)

        return ((names[a], names[b]) for a, b in spanning_links(len(names), near))

    members = clusters.select(F.col("node").alias("content"), F.col("root").alias("cluster")).join(sets, "content")
    texts = members.select("content", "cluster", "doc_id", "n_shingles").join(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id")
    return (in_parts(checkpointed(texts), "cluster", F.col("n_shingles"), CLUSTER_SHINGLES).select("cluster", "part", "content", "text")
            .mapInArrow(links_of(compare), LINKS))


def similar_documents(docs: DataFrame, percent: int = LEAST_PERCENT, size: int = SHINGLE) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links reach from
    the row) and kept (whether the row has that id) of every row of ``docs``
    (doc_id, text). ``percent`` is at least 85, what the bands are made for."""
    if percent < LEAST_PERCENT:
        raise ValueError(f"the bands find links from {LEAST_PERCENT} percent")
    rows = checkpointed(sketched(docs, size))
    sets = checkpointed(rows.filter("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")))
    clusters = connected_components(possible_links(sets, percent))
    linked = connected_components(confirmed_links(docs, sets, clusters, percent, size)).withColumnRenamed("node", "content")
    first = linked.join(sets, "content").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    classes = sets.select("content", "doc_id").join(linked.join(first, "root").select("content", "component_id"), "content", "left")
    # Dealt anew, so that the join below can split a set with very many copies.
    classes = checkpointed(classes.select("content", F.coalesce("component_id", "doc_id").alias("component_id")).hint("rebalance"))
    return rows.join(classes, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
