"""Finds word sequences that stand together far more often than chance.

Counting every short phrase of a corpus would send each of its words through
the cluster several times. Prefix-free parsing first cuts the texts where their
own content says so: a chunk ends wherever four consecutive words have a
certain checksum, and the next one begins with those words. Passages that
repeat are thus cut alike, and the distinct chunks with their frequencies form
a dictionary that stands for the whole corpus. Chunks overlap by one word less than
the longest phrase, and a phrase belongs to the chunk in which it begins
before the overlap, so each occurrence counts once.

Phrases are counted inside the distinct chunks, weighted by frequency: first
words, then pairs by their hashes, then phrases. A phrase can't be more frequent than its
parts, so phrases are only built where all their pairs may be frequent. A bitmap
of fixed size tells that; the fuller it is, the more rare phrases it lets
through, which cost time but are counted exactly and dropped like others.

Defined cases: null and empty texts have no words; a null language counts as
``und``; repeated rows count as often as they occur; other columns are
ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.sources.storage import checkpointed

LONGEST = 5
LEAST_COUNT = 100
#: Phrases reported for each language.
REPORTED = 2000
UNKNOWN = "und"
#: Each language's phrases are ranked in so many shares first, and the best of all shares together.
RANKED_SHARES = 64
#: Words that a chunk owns, on average.
CHUNK_WORDS = 16
#: Bytes of text, and chunks of the dictionary, that are worked on at once.
TEXT_TOGETHER, CHUNKS_TOGETHER = 8_000_000, 200_000
BITMAP_BITS = 1 << 26

#: What ends a piece of text becomes a full stop, which is then no part of a word.
BREAKS = ".,;:!?\n\x0b\x0c\r"
NORMAL = bytes.maketrans((ascii_uppercase + BREAKS + "\t").encode(), (ascii_lowercase + "." * len(BREAKS) + " ").encode())
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def coded(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's number, and the distinct words."""
    found = words.dictionary_encode()
    return found.indices.to_numpy(zero_copy_only=False), found.dictionary


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


def parse(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The chunks of ``texts``: how many words each owns, and its words joined by spaces."""
    data = "\n".join(texts).encode().translate(NORMAL).replace(b".", b" . ").decode()
    words = pc.split_pattern(pa.array([data]), " ").values
    words = words.filter(pc.not_equal(words, ""))
    breaks = pc.equal(words, ".").to_numpy(zero_copy_only=False)
    codes, distinct = coded(words)
    # One break follows the last piece.
    ends = np.r_[np.flatnonzero(breaks), len(words)]
    window = LONGEST - 1
    piece_end = np.repeat(ends, np.diff(np.r_[-1, ends]))[:len(words)]
    starts = ~breaks & np.r_[True, breaks][:len(words)]
    if len(words) > window:
        h = word_hashes(distinct)[codes]
        sums = sum(h[i:len(h) - window + 1 + i] * ODD[i] for i in range(window))
        at = np.flatnonzero(mixed(sums) % np.uint64(CHUNK_WORDS) == 0)
        starts[at[at + window <= piece_end[at]]] = True
    starts = np.flatnonzero(starts)
    after = np.minimum(np.r_[starts[1:], len(words)], piece_end[starts])
    sizes = np.minimum(after + window, piece_end[starts]) - starts
    listed = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), words.take(pa.array(ranges(starts, sizes))))
    return after - starts, pc.binary_join(listed, " ")


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, own, chunk, n): every distinct chunk of ``docs`` (lang, text), how
    many of its words it owns, and how often the texts hold it."""
    schema = "lang string, own int, chunk string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                waiting[lang].append(text)
                held += len(text)
                if held >= TEXT_TOGETHER:
                    yield from chunks(waiting)
                    waiting, held = defaultdict(list), 0
        yield from chunks(waiting)

    def chunks(waiting: dict[str, list[str]]) -> Iterator[pa.RecordBatch]:
        for lang, texts in waiting.items():
            own, found = parse(texts)
            yield pa.record_batch([pa.array([lang]).take(pa.array(np.zeros(len(own), np.int32))), pa.array(own.astype(np.int32)), found],
                                  ["lang", "own", "chunk"])

    texts = docs.filter("text != ''").select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    return texts.mapInArrow(run, schema).groupBy("lang", "own", "chunk").agg(F.count("*").alias("n"))


def marks(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slot and bit of each hash in a bitmap of 64-bit slots."""
    place = mixed(hashes) % np.uint64(BITMAP_BITS)
    return (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63))


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * ODD[0] + second * ODD[1])


def marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots, bits = marks(hashes)
    return bitmap[slots] & bits != 0


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """The bitmap of a column of words, or of pairs given by their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            slots, bits = marks(column.to_numpy().view(np.uint64) if column.type == pa.int64() else word_hashes(column))
            yield pa.record_batch([pa.array(slots), pa.array(bits.view(np.int64))], ["slot", "bits"])

    # At most one row for each slot.
    found = keys.mapInArrow(run, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.uint64)
    bitmap[found.column(0).to_numpy()] = found.column(1).to_numpy().view(np.uint64)
    return bitmap


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of ``batches``, about ``CHUNKS_TOGETHER`` at once."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch)
        if held >= CHUNKS_TOGETHER:
            yield pa.Table.from_batches(waiting).combine_chunks()
            waiting, held = [], 0
    if held:
        yield pa.Table.from_batches(waiting).combine_chunks()


def unpacked(rows: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The words of a dictionary's rows one after another: their numbers, the
    distinct words, each one's frequency and the end of its chunk; and where phrases begin."""
    own, chunks, n = (rows[c].chunk(0) for c in ("own", "chunk", "n"))
    split = pc.split_pattern(chunks, " ")
    offsets = split.offsets.to_numpy().astype(np.int64)
    codes, words = coded(split.flatten())
    sizes = np.diff(offsets)
    return (codes, words, np.repeat(n.to_numpy(), sizes), np.repeat(offsets[1:], sizes),
            ranges(offsets[:-1], own.to_numpy().astype(np.int64)))


def count_pairs(dictionary: DataFrame, often: np.ndarray) -> DataFrame:
    """(pair, n): how often each pair of the words in the bitmap ``often`` occurs
    in all languages together. Most pairs are rare, so only their hashes travel;
    pairs that share a hash are counted together, never too low."""
    shared = dictionary.sparkSession.sparkContext.broadcast(often)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in gathered(batches):
            codes, words, weight, end, at = unpacked(rows)
            hashes = word_hashes(words)
            may = marked(shared.value, hashes)[codes]
            at = at[at + 1 < end[at]]
            at = at[may[at] & may[at + 1]]
            pairs, place = np.unique(pair_hash(hashes[codes[at]], hashes[codes[at + 1]]), return_inverse=True)
            n = np.bincount(place, weight[at], len(pairs)).astype(np.int64)
            yield pa.record_batch([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    return dictionary.select("own", "chunk", "n").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def count_phrases(dictionary: DataFrame, pairs: np.ndarray | None = None) -> DataFrame:
    """(lang, length, phrase, n) of a chunk dictionary's words or, given a bitmap
    of pairs, of the phrases of two to five words made of these."""
    shared = None if pairs is None else dictionary.sparkSession.sparkContext.broadcast(pairs)
    schema = "lang string, length int, phrase string, n long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            for lang in pc.unique(table["lang"]).to_pylist():
                for length, phrases, n in phrases_of(table.filter(pc.equal(table["lang"], lang)).combine_chunks()):
                    same = pa.array(np.zeros(len(n), np.int32))
                    yield pa.record_batch([pa.array([lang]).take(same), pa.array([length], pa.int32()).take(same), phrases, pa.array(n)],
                                          ["lang", "length", "phrase", "n"])

    def phrases_of(rows: pa.Table) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
        codes, words, weight, end, at = unpacked(rows)
        if shared is None:
            n = np.bincount(codes[at], weight[at], len(words)).astype(np.int64)
            yield 1, words.filter(pa.array(n > 0)), n[n > 0]
            return
        h = word_hashes(words)[codes]
        may = np.r_[marked(shared.value, pair_hash(h[:-1], h[1:])), False]
        key = codes[at].astype(np.int64)
        for length in range(2, LONGEST + 1):
            stay = at + length <= end[at]
            stay[stay] = may[at[stay] + length - 2]
            at, key = at[stay], key[stay]
            if not len(at):
                return
            # Phrases of one length are told apart by one number, counted anew so that it stays small.
            _, first, key = np.unique(key * len(words) + codes[at + length - 1], return_index=True, return_inverse=True)
            parts = [words.take(pa.array(codes[at[first] + i])) for i in range(length)]
            yield length, pc.binary_join_element_wise(*parts, " "), np.bincount(key, weight[at]).astype(np.int64)

    return dictionary.select("lang", "own", "chunk", "n").mapInArrow(run, schema).groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(dictionary: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """(lang, length, phrase, n) of all phrases of up to five words that occur
    ``least`` times or more, and (lang, total) with each language's number of words."""
    words = checkpointed(count_phrases(dictionary))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    enough = F.col("n") >= least
    often = words.filter(enough)
    pairs = count_pairs(dictionary, bitmap_of(often.select("phrase"))).filter(enough)
    longer = count_phrases(dictionary, bitmap_of(pairs.select("pair"))).filter(enough)
    return checkpointed(often.unionByName(longer)), checkpointed(totals)


def joined(words: Column, first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(dictionary: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The phrases of each language whose parts meet most above chance: lang,
    rank, phrase, a (its count), l and r (its parts' counts where it is cut), n
    (the language's words) and score, floor(1000 * a * n / (l * r)).

    A phrase is cut where the score is lowest. Phrases that only ever occur
    inside a longer frequent one are left out."""
    counts, totals = frequent_phrases(dictionary, least)
    words = F.split("phrase", " ")
    phrases = counts.filter("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"))
    # Between a phrase and a longer one that is as frequent, those in between are as frequent too.
    inside = phrases.filter("length > 2").select("lang", "a", F.explode(F.array(
        joined(words, 1, F.col("length") - 1), joined(words, 2, F.col("length") - 1))).alias("phrase")).distinct()
    whole = phrases.join(inside, ["lang", "phrase", "a"], "left_anti")

    cuts = whole.select("*", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut")).select(
        "*", joined(words, 1, F.col("cut")).alias("head"), joined(words, F.col("cut") + 1, F.col("length") - F.col("cut")).alias("tail"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    # Products of two counts need up to 38 digits; there are few languages.
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = (cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(totals, "lang")
            .withColumn("above", exact("a") * F.lit(1000).cast("decimal(4,0)") * F.col("total").cast("decimal(15,0)"))
            .withColumn("score", F.expr("above div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")))
    scored = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    ranked = lambda *group: F.row_number().over(Window.partitionBy("lang", *group).orderBy(F.desc("score"), F.desc("a"), "phrase"))
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_SHARES))
    return (scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score", share.alias("share"))
            .withColumn("rank", ranked("share")).filter(F.col("rank") <= reported)
            .withColumn("rank", ranked()).filter(F.col("rank") <= reported)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
