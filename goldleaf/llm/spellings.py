"""Groups spelling variants of words by pivotal grams.

Two words are near if one inserted, deleted or replaced character makes one
into the other. To find such pairs without comparing all words, every word
names its rarest bigrams, its prefix, and among them the two disjoint ones that
are rarest together, its pivots. One edit spoils at most one pivot, and the other then
lies in the near word's prefix, if that word's prefix reaches at least as far
in the order of rarity.

Positions limit where: an edit after the first pivot leaves all up to its end as it is, one
before the second pivot all from its start, and on the side of the edit only a few
characters around it differ. Words therefore meet under a length and their text
outside such a window, and are then verified.

A word's form is its most frequent near word, if that is much more frequent;
following forms to the last one gives the word's root.

Words, grams and pairs are counted and joined by Spark. Only the counts of
bigrams, at most the square of the alphabet, reach the driver and every task.

Defined cases: null and empty texts have no words; repeated rows count as
often as they occur; other columns are ignored; of equally frequent forms the
first in code-point order wins; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.sources.storage import checkpointed

LETTERS = r"[A-Za-zÀ-ÿ]"
#: Characters of a word at least; shorter words have too many neighbours to tell a slip from another word.
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: How many times as frequent as a word its form must be.
FORM_FACTOR = 10
#: One edit spoils at most this many of a word's bigrams.
SPOILED = 2
#: Characters around an edit that near words may differ in when they meet.
#: Fewer mean more keys for each word and fewer pairs to verify.
AROUND_EDIT = 3

KEYS = "key long, reach int, word string, n long"


def runs_of_letters(text: Column, least: int = LEAST_LENGTH) -> Column:
    """All maximal runs of at least ``least`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return F.transform(runs, lambda r: F.translate(r, ascii_uppercase, ascii_lowercase))


def pivots(places: list[int], ranks: list[int]) -> tuple[int, int]:
    """The two disjoint grams of least joint rank among those at ``places`` (in
    ascending order): the best gram that ends before each place is kept on the way."""
    best, chosen, ends = None, (places[0], places[-1]), 0
    least = None  # the rarest gram so far that ends before the present one begins
    for at, rank in zip(places, ranks):
        while places[ends] + 2 <= at:
            if least is None or ranks[ends] < least[0]:
                least = ranks[ends], places[ends]
            ends += 1
        if least is not None and (best is None or least[0] + rank < best):
            best, chosen = least[0] + rank, (least[1], at)
    return chosen


def keys_beside(word: str, at: int, before: bool, length: int) -> Iterator[str]:
    """What ``word`` has in common with near words of ``length`` characters if
    the edit is on the given side of its gram ``at``: the text outside each
    window that may hold the edit."""
    begin, end = (0, at + length - len(word)) if before else (at + 2, length)
    for head in range(begin, max(end, begin + 1), AROUND_EDIT):
        tail = length - min(head + AROUND_EDIT, end)
        if begin <= end and head + tail <= len(word):
            yield f"{length} {head} {word[:head]} {word[len(word) - tail:]}"


def word_keys(word: str, order: dict[str, int], seeking: bool) -> tuple[int, set[str]]:
    """The rank that a word's prefix reaches, and the keys under which it
    seeks near words by its pivots or is found by its prefix."""
    ranks = [order[word[i:i + 2]] for i in range(len(word) - 1)]
    reach = sorted(ranks)[min(SPOILED, len(ranks) - 1)]
    places = [i for i, r in enumerate(ranks) if r <= reach]
    if not seeking:
        return reach, {k for at in places for before in (False, True) for k in keys_beside(word, at, before, len(word))}
    first, second = pivots(places, [ranks[i] for i in places])
    lengths = range(len(word) - 1, len(word) + 2)
    return reach, {k for n in lengths for at, before in ((first, False), (second, True)) for k in keys_beside(word, at, before, n)}


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words of ``words`` (word, n; each word once, of four
    characters or more), in both directions: word, n, near and near_n."""
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substr("word", i, F.lit(2)))
    counts = words.select(F.explode(grams).alias("gram")).groupBy("gram").count()
    order = {r["gram"]: i for i, r in enumerate(counts.orderBy("count", "gram").collect())}

    def keys(seeking: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [word_keys(w, order, seeking) for w in batch.column(0).to_pylist()]
                own = pa.array([i for i, (_, k) in enumerate(found) for _ in k], pa.int32())
                hashes = [xxhash.xxh64_intdigest(k) - (1 << 63) for _, keys in found for k in keys]
                reach = pa.array([r for r, _ in found], pa.int32())
                yield pa.record_batch([pa.array(hashes, pa.int64()), reach.take(own), batch.column(0).take(own), batch.column(1).take(own)],
                                      ["key", "reach", "word", "n"])

        return words.select("word", "n").mapInArrow(run, KEYS)

    found = keys(seeking=False).select("key", F.col("reach").alias("near_reach"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (keys(seeking=True).join(found, "key")
             .filter((F.col("reach") <= F.col("near_reach")) & (F.col("word") != F.col("near"))
                     & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n"))
    # Each pair in both directions, from one pass over the join.
    ways = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways)).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word that forms lead
    to. A turn doubles the steps, and every step makes a word more frequent
    by a factor, so few turns are needed."""
    roots, left = forms.select("word", F.col("form").alias("root")), 1
    while left:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                        F.col("next").isNotNull().alias("moved")))
        left = roots.filter("moved").count()
        roots = roots.drop("moved")
    return roots


def group_variants(words: DataFrame, factor: int = FORM_FACTOR) -> DataFrame:
    """word, form, root, n, n_near and form_n of every row of ``words`` (word, n)."""
    words = checkpointed(words)
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    best = checkpointed(best.select("word", "n_near", F.col("best.form").alias("near"), (-F.col("best.less")).alias("near_n")))
    is_form = F.col("near_n") >= factor * F.col("n")
    found = checkpointed(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")))
    roots = follow_forms(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(occurrences: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) of the words of ``occurrences`` (word) that are long and frequent enough."""
    return (occurrences.filter(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= least_count))
