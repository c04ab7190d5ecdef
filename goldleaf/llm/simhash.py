"""Near-duplicate documents by SimHash fingerprints and anchor points.

A text's fingerprint has 64 bits: a bit is set if more than half of its word
shingles' hashes set it. Fingerprints that differ in few bits belong to near
copies.

Pairs are found with a covering code. If two fingerprints differ in at most
three bits, one of their halves differs in at most one. The 31 lower bits of a
half lie within one bit of a code word of the perfect Hamming code, and its top
bit is a code of its own; these code words are the anchors. Every fingerprint
is copied to all anchors within the covering radius plus the half's threshold,
that is two bits, so such a pair meets at an anchor. Fingerprints are compared
only there, over all 64 bits, and an anchor passes on just enough links to
connect what it links. Copies share a fingerprint and are compared once.

Defined cases: a text without words (null, empty, blank) has fingerprint zero,
which links like any other; fewer words than a shingle make one shingle;
repeated rows stay; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.operators.components import connected_components
from goldleaf.sources.storage import checkpointed

SEED = 42
#: The anchors of a half lie within one bit of it and are searched one further.
HALF_THRESHOLD = 1
MAX_DISTANCE = 2 * HALF_THRESHOLD + 1
#: An anchor with more members than this is searched link by link.
SMALL_GROUP = 64

#: Bits i < j of a Hamming word with i xor j = s, for each syndrome s.
PAIRS = [np.array([(1 << (i - 1)) | (1 << ((i ^ s) - 1)) for i in range(1, 32) if s and i < i ^ s], dtype=np.uint64)
         for s in range(32)]
TOP_BIT = np.uint64(1 << 31)
#: The bits of a half that count towards each bit of its syndrome.
PARITY = [np.uint64(sum(1 << (i - 1) for i in range(1, 32) if i >> b & 1)) for b in range(5)]


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a whole text; A-Z count as lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype=">u8")
    total = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        total += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors within two bits of each 32-bit half: the half's index, the anchor."""
    syndrome = sum((np.bitwise_count(half & p).astype(np.int64) & 1) << b for b, p in enumerate(PARITY))
    flip = np.where(syndrome > 0, np.uint64(1) << np.maximum(syndrome - 1, 0).astype(np.uint64), np.uint64(0))
    nearest = half ^ flip
    rows, found = [np.arange(len(half))] * 2, [nearest, nearest ^ TOP_BIT]
    for s in range(1, 32):
        at = np.flatnonzero(syndrome == s)
        rows.append(np.repeat(at, len(PAIRS[s])))
        found.append((half[at, None] ^ PAIRS[s]).ravel())
    return np.concatenate(rows), np.concatenate(found)


def replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies each fingerprint to its anchors; bit 32 tells the halves' anchors apart."""
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for side, half in enumerate((prints & np.uint64(0xFFFFFFFF), prints >> np.uint64(32))):
            rows, found = anchors(half)
            yield pa.record_batch([pa.array((found | np.uint64(side << 32)).view(np.int64)),
                                   pa.array(prints[rows].view(np.int64))], ["anchor", "fingerprint"])


def group_links(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect one anchor's linked members: each member is compared
    with those that no earlier one has reached."""
    left = np.ones(len(prints), bool)
    for first in range(len(prints)):
        if not left[first]:
            continue
        left[first] = False
        reached = [first]
        while reached:
            at = reached.pop()
            rest = np.flatnonzero(left)
            near = rest[np.bitwise_count(prints[rest] ^ prints[at]) <= distance]
            left[near] = False
            reached.extend(near.tolist())
            yield np.full(len(near), at), near


def anchor_links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked fingerprints of rows sorted by anchor, small groups all at once."""
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[begins, len(keys)])
    a, b = [], []
    for begin, size in zip(begins[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        for x, y in group_links(prints[begin:begin + size], distance):
            a.append(begin + x)
            b.append(begin + y)
    small = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= SMALL_GROUP), sizes))
    ends = np.repeat(begins + sizes, sizes)
    step = 1
    while len(small := small[small + step < ends[small]]):
        near = small[np.bitwise_count(prints[small] ^ prints[small + step]) <= distance]
        a.append(near)
        b.append(near + step)
        step += 1
    join = lambda parts: np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
    return prints[join(a)], prints[join(b)]


def links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``distance`` bits
    apart; they connect every such pair, directly or over others of its anchor."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"these anchors cover up to {MAX_DISTANCE} differing bits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            new = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            if not len(new[0]):
                continue
            waiting.append(new)
            if new[0][0] == new[0][-1] == waiting[0][0][-1]:
                continue  # an anchor that goes on
            keys, prints = (np.concatenate(x) for x in zip(*waiting))
            done = np.searchsorted(keys, keys[-1])
            yield found(keys[:done], prints[:done])
            waiting = [(keys[done:], prints[done:])]
        if waiting:
            yield found(*(np.concatenate(x) for x in zip(*waiting)))

    def found(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = anchor_links(keys, prints, distance) if len(keys) else (prints, prints)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return (prints.select("fingerprint").distinct()
            .mapInArrow(replicas, "anchor long, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that links reach from the row, for every row of ``docs``."""
    prints = checkpointed(fingerprints(docs, shingle))
    first = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(links(first, distance)).withColumnRenamed("node", "fingerprint")
    members = members.join(first, "fingerprint")
    roots = members.groupBy("root").agg(F.min("first_id").alias("root_id"))
    linked = members.join(roots, "root").select("fingerprint", "root_id")
    classes = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root_id", "first_id").alias("component_id"))
    # Dealt anew, so that the join below can split a fingerprint with very many copies.
    classes = checkpointed(classes.hint("rebalance"))
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with all its columns and one document of each class, the one
    with the smallest doc_id; documents without an id stay."""
    classes = near_duplicates(docs, shingle, distance)
    copies = classes.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
