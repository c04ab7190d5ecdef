"""Removes passages that repeat: rolling hashes of every window of words.

A window is a run of ``size`` words of one document. Its Rabin-Karp hash is
the difference of two running sums over the text's bytes, so one pass hashes
all windows. Of equal windows the one in the smallest doc_id (there, the first)
is kept; the words that any other covers are removed.

The windows are counted in two steps. A task first settles the repeats within
its own block of documents and passes on each distinct hash once, with the place
where it comes first; a passage shared by very many documents thus reaches the
second step once per block. There, hashes are dealt by value to buckets sized
by the input, the earliest place wins, and the others go to their documents'
buckets, where overlapping windows merge into maximal intervals.

A document is known by its doc_id and a hash of its text. Rows that share a
doc_id count as one document: a window is removed for another at an earlier
start, and two at the same start both stay.

Defined cases: null, empty and short texts have no window and lose nothing; a
repeated row loses what the row itself loses; a null doc_id comes before all
others; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 20
#: Characters of text whose windows make one bucket, on average.
BUCKET_CHARS = 8_000_000
#: Characters of text whose repeats a task settles together as one block.
BLOCK_CHARS = 16_000_000
#: Bytes kept of a hash within its bucket, whose number holds the leading bits.
HASH_BYTES = 7
NO_ID = -(1 << 63)

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)
#: BASE times this is 1 modulo 2**64.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: A random value for each byte, so that hashes don't follow the alphabet's order.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of all word windows of texts, with the tables of powers kept."""

    def __init__(self, size: int = WINDOW):
        self.size, self.up, self.down = size, powers(BASE, 1024), powers(INVERSE, 1024)

    def windows(self, text: bytes) -> np.ndarray:
        """The hash of each window of ``text``, in order. Words are taken as if
        one space stood between them, so white space makes no difference."""
        data = np.frombuffer(b" ".join(text.split()), np.uint8)
        spaces = np.flatnonzero(data == 32)
        starts, ends = np.r_[0, spaces + 1], np.r_[spaces, len(data)]
        if len(starts) < self.size or not len(data):
            return np.zeros(0, np.uint64)
        if len(self.up) < len(data):
            self.up, self.down = powers(BASE, 2 * len(data)), powers(INVERSE, 2 * len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[:len(data)], out=sums[1:])
        starts, ends = starts[:len(starts) - self.size + 1], ends[self.size - 1:]
        found = (sums[ends] - sums[starts]) * self.down[starts]
        return mixed(found)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads a hash over all its bits, one to one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def intervals(starts: np.ndarray, size: int) -> np.ndarray:
    """Sorted starts of windows merged to maximal runs of words: begin, end, begin, ..."""
    new = np.flatnonzero(np.diff(starts) > size)
    return np.stack([starts[np.r_[0, new + 1]], starts[np.r_[new, -1]] + size], axis=1).astype(np.uint32).ravel()


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where the rows of sorted columns change, with 0 first and the length last."""
    changed = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.r_[0, np.flatnonzero(changed) + 1, len(columns[0])]


def later(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Marks the windows that an equal one precedes."""
    out = np.zeros(len(hashes), bool)
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    order = order[np.r_[equal, False] | np.r_[False, equal]]  # the others are the only ones of their kind
    order = order[np.lexsort((start[order], doc[order], hashes[order]))]
    at = runs(hashes[order])
    first = np.repeat(order[at[:-1]], np.diff(at)) if len(order) else order
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


PARTS = (np.int64, np.int32, np.uint32, np.uint32)


def packed(doc: np.ndarray, key: np.ndarray, start: np.ndarray) -> bytes:
    """Places of windows in the order of their documents: documents once
    each with their number of windows, and starts as steps."""
    at = runs(doc, key)
    step = np.diff(start.astype(np.uint32), prepend=np.uint32(0))
    parts = [np.diff(doc[at[:-1]], prepend=0), key[at[:-1]], np.diff(at).astype(np.uint32), step]
    planes = b"".join(p.astype(t).view(np.uint8).reshape(len(p), -1).T.tobytes() for p, t in zip(parts, PARTS))
    return np.array([len(at) - 1, len(doc)], np.int64).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> tuple[np.ndarray, ...]:
    documents, windows = (int(n) for n in np.frombuffer(data[:16], np.int64))
    lengths = [documents, documents, documents, windows]
    sizes = [n * np.dtype(t).itemsize for n, t in zip(lengths, PARTS)]
    planes, parts, at = pa.decompress(data[16:], sum(sizes), "zstd", asbytes=True), [], 0
    for n, t, size in zip(lengths, PARTS, sizes):
        plane = np.frombuffer(planes, np.uint8, size, at).reshape(-1, n)
        parts.append(np.ascontiguousarray(plane.T).view(t).ravel())
        at += size
    doc, key, count, step = parts
    return np.repeat(np.cumsum(doc), count), np.repeat(key, count), np.cumsum(step, dtype=np.uint32)


def low_bytes(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def from_low_bytes(data: bytes) -> np.ndarray:
    low = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return np.pad(low, ((0, 0), (0, 8 - HASH_BYTES))).view("<u8").ravel()


#: Places of windows for a bucket: with hashes to compare, without to remove.
MESSAGE = pa.schema([("bucket", pa.int32()), ("places", pa.binary()), ("hashes", pa.binary())])
REMOVAL = pa.schema([("doc_id", pa.int64()), ("key", pa.int32()), ("gone", pa.binary())])


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.record_batch([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


def dealt(bucket: np.ndarray, doc: np.ndarray, key: np.ndarray, start: np.ndarray, hashes: np.ndarray | None = None) -> Iterator[tuple]:
    """One row for each bucket, its windows in their order."""
    order = np.argsort(bucket, kind="stable")
    at = runs(bucket[order])
    for a, b in zip(at[:-1], at[1:]):
        if a < b:
            own = order[a:b]
            yield int(bucket[own[0]]), packed(doc[own], key[own], start[own]), None if hashes is None else low_bytes(hashes[own])


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[bytes | None]]]:
    """Places and hashes of each bucket, from rows sorted by bucket."""
    current, places, hashes = None, [], []
    for batch in batches:
        for bucket, place, low in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != current and places:
                yield places, hashes
                places, hashes = [], []
            current = bucket
            places.append(place)
            hashes.append(low)
    if places:
        yield places, hashes


def repeated_intervals(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """(doc_id, key, gone): the intervals of words to remove, as pairs of
    uint32, for each of ``docs`` (doc_id, key, text) that loses words."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = 1 + chars // BUCKET_CHARS
    width = np.uint64(min((1 << 64) // buckets + 1, (1 << 64) - 1))

    def to_remove(doc: np.ndarray, key: np.ndarray, start: np.ndarray) -> list[tuple]:
        """Rows for the documents' own buckets."""
        order = np.lexsort((start, key, doc))
        home = (mixed(doc.view(np.uint64)) // width).astype(np.int32)
        return list(dealt(home[order], doc[order], key[order], start[order]))

    def settle(block: list[tuple]) -> Iterator[pa.RecordBatch]:
        """One block's own repeats, and its distinct windows for each bucket."""
        block.sort(key=lambda r: r[:2])
        lengths = [len(h) for _, _, h in block]
        doc = np.repeat(np.array([d for d, _, _ in block], np.int64), lengths)
        key = np.repeat(np.array([k for _, k, _ in block], np.int32), lengths)
        start = np.concatenate([np.arange(n, dtype=np.uint32) for n in lengths])
        hashes = np.concatenate([h for _, _, h in block])
        block.clear()
        gone = later(hashes, doc, start)
        yield batch_of(to_remove(doc[gone], key[gone], start[gone]), MESSAGE)
        doc, key, start, hashes = (x[~gone] for x in (doc, key, start, hashes))
        for row in dealt((hashes // width).astype(np.int32), doc, key, start, hashes):
            yield batch_of([row], MESSAGE)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, block, held = RollingHash(size), [], 0
        for batch in batches:
            for doc, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = rolling.windows(text.encode()) if text else ()
                if len(found):
                    block.append((NO_ID if doc is None else doc, key, found))
                    held += len(text)
                if held >= BLOCK_CHARS:
                    yield from settle(block)
                    held = 0
        if block:
            yield from settle(block)

    def first_wins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, hashes in by_bucket(batches):
            yield batch_of([(int(bucket_of(p)), p, None) for p, h in zip(places, hashes) if h is None], MESSAGE)
            windows = [(*unpacked(p), from_low_bytes(h)) for p, h in zip(places, hashes) if h is not None]
            if windows:
                doc, key, start, low = (np.concatenate(x) for x in zip(*windows))
                gone = later(low, doc, start)
                yield batch_of(to_remove(doc[gone], key[gone], start[gone]), MESSAGE)

    def bucket_of(places: bytes) -> int:
        return mixed(unpacked(places)[0][:1].view(np.uint64))[0] // width

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for places, _ in by_bucket(batches):
            doc, key, start = (np.concatenate(x) for x in zip(*map(unpacked, places)))
            order = np.lexsort((start, key, doc))
            doc, key, start = doc[order], key[order], start[order]
            at = runs(doc, key)
            yield batch_of([(int(doc[a]), int(key[a]), intervals(start[a:b], size).tobytes()) for a, b in zip(at[:-1], at[1:])], REMOVAL)

    message = "bucket int, places binary, hashes binary"
    windows = docs.select("doc_id", "key", "text").mapInArrow(hashed, message).repartition("bucket").sortWithinPartitions("bucket")
    removals = windows.mapInArrow(first_wins, message).repartition("bucket").sortWithinPartitions("bucket")
    return removals.mapInArrow(merged, "doc_id long, key int, gone binary")


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and the kept text (words joined by a space)
    of every row of ``docs`` (doc_id, text)."""
    docs = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("key"), "text")
    gone = repeated_intervals(docs, size)

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(len(t), pa.compress(t, "zstd", asbytes=True)) for t in ((x or "").encode() for x in batch.column(2).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([n for n, _ in texts], pa.int64()),
                                   pa.array([t for _, t in texts], pa.binary())], ["own_id", "own_key", "size", "text"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [kept(*r) for r in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string())))]
                                  if rows else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())],
                                  ["doc_id", "n_words", "n_removed", "text"])

    texts = docs.mapInArrow(shrink, "own_id long, own_key int, size long, text binary")
    return (texts.join(gone, (F.coalesce("own_id", F.lit(NO_ID)) == gone.doc_id) & (F.col("own_key") == gone.key), "left")
            .select("own_id", "size", texts.text, "gone")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string"))


def kept(size: int, text: bytes, gone: bytes | None) -> tuple[int, int, str]:
    words = pa.decompress(text, size, "zstd", asbytes=True).split() if size else []
    keep = np.ones(len(words), bool)
    for begin, end in np.frombuffer(gone or b"", np.uint32).reshape(-1, 2):
        keep[begin:end] = False
    left = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
    return len(words), len(words) - len(left), b" ".join(left).decode()
