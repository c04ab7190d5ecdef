"""Finds benchmark passages in documents by hashed word windows.

Texts are normalised to lower-case words. Every run of ``size`` words of a
benchmark item is a window (an item of fewer words is one window). A
document's windows are hashed in place and looked up in the hash set of the
benchmark's windows; a hit is verified word by word before it counts. The set
is broadcast while its counted size allows and joined by a shuffle beyond.

All of it is DataFrame expressions.

Defined cases: null and empty texts have no words and are never hit, and such
items occur nowhere; repeated document rows are judged once each; an item's
repeated rows count once; a null item_id is left out of the found items; other
columns are ignored; an empty benchmark hits nothing.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.expressions import bound
from goldleaf.sources.storage import checkpointed

WINDOW = 10
#: What separates words: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows (some 200 bytes each) that are sent to every executor at most.
BROADCAST_WINDOWS = 500_000
#: Words of a text that are looked up together; a longer text is cut into parts that overlap.
PART_WORDS = 1000


def words(text: Column) -> Column:
    """The normalised words of a text, an empty array for a null text."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def windows(item_words: Column, size: int) -> Column:
    """All runs of ``size`` words, or the whole sequence if it has fewer."""
    last = F.greatest(F.size(item_words) - size, F.lit(0))
    return F.when(F.size(item_words) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(item_words, i + 1, size)))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Each distinct window with its length, hash and the items it occurs in."""
    return (benchmark.select("item_id", F.explode(windows(words(F.col("text")), size)).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items"))
            .select("window", "items", F.size("window").alias("length"), window_hash(F.transform("window", lambda w: F.xxhash64(w))).alias("hash")))


def window_hash(word_hashes: Column) -> Column:
    return F.xxhash64(word_hashes)


def document_windows(word_hashes: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, in order."""
    # Of a shorter text, the sequence's one entry (0) is dropped.
    last = F.size(word_hashes) - length
    hashes = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: window_hash(F.slice(word_hashes, i + 1, length)))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): n_words, hits (the indexes
    of hit words) and items (the item_ids with a window in the text)."""
    listed = checkpointed(benchmark_windows(benchmark, size))
    per_length = {r["length"]: r["count"] for r in listed.groupBy("length").count().collect()}  # at most ``size`` rows
    if sum(per_length.values()) <= BROADCAST_WINDOWS:
        listed = F.broadcast(listed)

    part = lambda all_: F.transform(F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), F.lit(PART_WORDS)), lambda i: F.struct(
        i.alias("begin"), F.size(all_).alias("n_words"), F.slice(all_, i + 1, PART_WORDS + size - 1).alias("words")))
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    texts = texts.select("doc_id", "row", F.explode(bound(words(F.col("text")), part)).alias("part"))
    texts = texts.select("doc_id", "row", "part.*").withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    # Entry 0 keeps its row whatever is found (its hash only deals these entries
    # over tasks); each length's windows follow.
    entries = [F.array(F.xxhash64("row")), *(document_windows(F.col("hashes"), n) for n in sorted(per_length))]
    before, at, length = F.lit(1), F.lit(-1), F.lit(0)
    for n in sorted(per_length):
        reached = F.col("entry") >= before
        at, length = F.when(reached, F.col("entry") - before).otherwise(at), F.when(reached, n).otherwise(length)
        before = before + F.greatest(F.size("words") - n + 1, F.lit(0))
    # Each entry takes its own window into the join, never the whole text.
    hits = (texts.select("doc_id", "row", "begin", "n_words", "words", F.posexplode(F.concat(*entries)).alias("entry", "hash"))
            .select("doc_id", "row", "hash", "begin", "n_words", at.alias("at"),
                    F.slice("words", F.greatest(at, F.lit(0)) + 1, length).alias("own"))
            .join(listed, "hash", "left").filter((F.col("at") < 0) | (F.col("own") == F.col("window"))))
    is_window = F.col("at") >= 0
    return (hits.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.collect_set(F.when(is_window, F.sequence(F.col("begin") + F.col("at"), F.col("begin") + F.col("at") + F.col("length") - 1))).alias("runs"),
        F.collect_set(F.when(is_window, F.col("items"))).alias("found"))
        .select("doc_id", "n_words", F.array_distinct(F.flatten("runs")).alias("hits"), F.array_distinct(F.flatten("found")).alias("items")))


def contamination_report(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: word, hit and item counts, a digest of the items
    (as strings, sorted, joined by commas) and whether anything was hit."""
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return find_contamination(docs, benchmark, size).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with all its columns, without documents that hold a benchmark
    window; a document without an id stays."""
    hit = find_contamination(docs, benchmark, size).filter(F.size("hits") > 0).select("doc_id").distinct()
    return docs.join(hit, "doc_id", "left_anti").select(docs.columns)
