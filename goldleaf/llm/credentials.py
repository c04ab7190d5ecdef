"""Finds credentials in texts by patterns and by the entropy of their characters.

Three patterns find assignments to secret names, access keys and long hex
strings. Beyond them, long strings of letters and digits are candidates: a
window slides over each and its Shannon entropy is kept up to date from the
counts of the character that enters and the one that leaves. Windows over the
limit of their character class (hex digits or the wider base64 set) make a
span, unless the string is one of the known harmless forms.

All of it is DataFrame expressions. Positions count characters from 0, ends
are exclusive.

Defined cases: null and empty texts hold nothing; repeated rows are scanned
once each; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.expressions import bound

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A pattern and the group whose length counts, with the least length.
PATTERNS = {"assign": (ASSIGN, 1, 12), "access": (r"AKIA[A-Z0-9]{14,}", 0, 18), "hex": (r"[0-9a-f]{16,}", 0, 16)}

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Bits per character that a window must reach, of at most log2(WINDOW).
HEX_LIMIT, BASE64_LIMIT = 3.0, 3.8
#: Harmless strings of high entropy: plain words, numbers, UUIDs, paths, placeholders.
#: No piece of a path mixes upper case, lower case and digits, as those of a key with slashes do.
ALLOWED = (r"^[^0-9]*$", r"^[^A-Za-z]*$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^(?!(.*/)?(?=[^/]*[a-z])(?=[^/]*[A-Z])[^/]*[0-9])/?(?:[A-Za-z0-9_-]{1,19}+/)++[A-Za-z0-9_-]{0,19}+$", r"(?i)example|placeholder|dummy|x{8}")
#: Matches whose positions are summed up at a time, so that the list of them is seldom copied.
MATCHES_TOGETHER = 500
#: A window's counts take 5 bits each, so many to a number.
COUNTS_TOGETHER = 12


def found(text: Column, pattern: str, group: int) -> Column:
    """Each match of ``pattern``: where it starts and ends, its text and the group's length."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # Each match with the text before it; the text after all of them has no match.
    entries = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("before"), matches.alias("match"), groups.alias("group")),
                       lambda e: e["match"].isNotNull())
    parts = bound(entries, lambda all_: F.transform(F.sequence(F.lit(1), F.size(all_), F.lit(MATCHES_TOGETHER)),
                                                    lambda i: F.slice(all_, i, MATCHES_TOGETHER)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string,size:int>>").alias("spans"))

    def add(state: Column, e: Column) -> Column:
        begin = state["at"] + F.length(e["before"])
        end = begin + F.length(e["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), e["match"].alias("match"), F.length(e["group"]).alias("size"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def add_part(state: Column, part: Column) -> Column:
        own = F.aggregate(part, F.struct(state["at"].alias("at"), start["spans"].alias("spans")), add)
        return bound(own, lambda o: F.struct(o["at"].alias("at"), F.concat(state["spans"], o["spans"]).alias("spans")))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add_part, lambda s: s["spans"])).otherwise(start["spans"])


def weight(count: Column) -> Column:
    """count * log2(count), with 0 for none."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def high_entropy(candidate: Column) -> Column:
    """From the first to the last window of a string that reaches the limit: its
    start and end in the string, the end 0 if no window does."""
    hex_limit, base64_limit = (WINDOW * (log2(WINDOW) - limit) for limit in (HEX_LIMIT, BASE64_LIMIT))
    most_repeats = F.when(candidate.rlike("^[0-9a-fA-F]+$"), F.lit(hex_limit)).otherwise(F.lit(base64_limit))

    shift = lambda code: 5 * (code % COUNTS_TOGETHER)
    place = lambda code: F.floor(code / COUNTS_TOGETHER).cast("int")
    bit = lambda k, code: F.when(k == place(code), F.call_function("shiftleft", F.lit(1).cast("long"), shift(code))).otherwise(F.lit(0))
    count = lambda counts, code: F.call_function("shiftright", F.get(counts, place(code)), shift(code)).bitwiseAND(F.lit(31))

    def slide(state: Column, enters: Column, most: Column) -> Column:
        # The window's characters so far; the first leaves once the window is full.
        full, leaves = state["at"] >= WINDOW, F.get(state["recent"], F.lit(0))
        more, less = count(state["counts"], enters), count(state["counts"], leaves)
        # Sum of the counts' weights: entropy is log2(WINDOW) - total / WINDOW.
        total = state["total"] + F.when(full & (enters == leaves), F.lit(0.0)).otherwise(
            weight(more + 1) - weight(more) + F.when(full, weight(less - 1) - weight(less)).otherwise(F.lit(0.0)))
        counts = F.transform(state["counts"], lambda c, k: c + bit(k, enters) - F.when(full, bit(k, leaves)).otherwise(F.lit(0)))
        recent = F.concat(F.when(full, F.slice(state["recent"], 2, WINDOW)).otherwise(state["recent"]), F.array(enters))
        at = state["at"] + 1
        return bound(F.struct(at.alias("at"), total.alias("total")), lambda now: F.struct(
            now["at"].alias("at"), recent.alias("recent"), counts.alias("counts"), now["total"].alias("total"),
            F.when((now["at"] >= WINDOW) & (now["total"] <= most) & (state["end"] == 0), now["at"] - WINDOW).otherwise(state["start"]).alias("start"),
            F.when((now["at"] >= WINDOW) & (now["total"] <= most), now["at"]).otherwise(state["end"]).alias("end")))

    codes = F.transform(F.split(candidate, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    none = F.array_repeat(F.lit(0).cast("long"), len(ALPHABET) // COUNTS_TOGETHER + 1)
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("recent"), none.alias("counts"), F.lit(0.0).alias("total"),
                    F.lit(0).alias("start"), F.lit(0).alias("end"))
    return bound(most_repeats, lambda most: F.aggregate(codes, zero, lambda s, c: slide(s, c, most),
                                                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans (start, kind's number, end, kind), in order, of every
    row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    kinds = [*PATTERNS, "entropy"]

    def spans(kind: str, at: Column) -> Column:
        return F.transform(at, lambda s: F.struct(s["start"].alias("start"), F.lit(kinds.index(kind)).alias("number"),
                                                  s["end"].alias("end"), F.lit(kind).alias("kind")))

    base = [spans(kind, long_enough(found(text, pattern, group), least)) for kind, (pattern, group, least) in PATTERNS.items()]
    harmless = lambda s: F.exists(F.array(*map(F.lit, ALLOWED)), lambda p: F.regexp_like(s["match"], p))
    strings = F.filter(found(text, CANDIDATE, 0), lambda s: ~harmless(s))

    def located(s: Column) -> Column:
        return bound(high_entropy(s["match"]), lambda own: F.struct(
            (s["start"] + own["start"]).alias("start"),
            F.when(own["end"] > 0, s["start"] + own["end"]).otherwise(F.lit(0)).alias("end")))

    return docs.select("doc_id", F.concat(*base).alias("base"), F.transform(strings, located).alias("entropy")).select(
        "doc_id", F.array_sort("base").alias("base"),
        F.array_sort(F.concat("base", spans("entropy", F.filter("entropy", lambda s: s["end"] > 0)))).alias("spans"))


def long_enough(spans: Column, least: int) -> Column:
    return F.filter(spans, lambda s: s["size"] >= least)


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: counts of the patterns' finds, a digest of them, and all spans."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select("doc_id", *map(count, PATTERNS), F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                                     span_list(F.col("spans")).alias("spans"))
