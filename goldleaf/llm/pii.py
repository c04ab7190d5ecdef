"""Finds personal data in whole texts by patterns and a trained tagger.

Patterns find mail addresses, IP addresses, card and phone numbers whose form
or check digit settles the matter. Their finds label the text around them, and
from a bounded sample of it a character tagger (a bidirectional LSTM with a
CRF) learns what personal data looks like in its context. Every text is then cut
into overlapping windows and tagged whole. Windows are reconciled over the
text: each character takes its label from the window that sees most around it,
and runs of one label join to spans across windows. Spans that touch none of
the patterns' finds are added to them.

Positions count characters from 0, ends are exclusive.

Defined cases: null and empty texts hold nothing; repeated rows are judged once
each; other columns are ignored; if the sample holds no personal data, there
is nothing to learn from and the patterns stand alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.llm.batches import parts
from goldleaf.llm.tagger import PADDING, Tagger, codes
from goldleaf.sources.storage import checkpointed

KINDS = ("email", "ip", "card", "phone")
#: Patterns start where no longer match could have started, so long runs are read once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
AROUND_AT = re.compile(r"[A-Za-z0-9._%+@-]*")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: What every find of the patterns holds some of: documents with it are sampled for themselves.
HINT = r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]\.[0-9]+\.[0-9]+\.[0-9]|[0-9]([\x20-]?[0-9]){13}"
#: Documents the tagger learns from, at most, and windows taken from them: half
#: of each are chosen among those with personal data, however rare it is.
TRAINING_DOCUMENTS, TRAINING_WINDOWS = 6000, 3000
TRAINING_LENGTH = 96
#: Characters a window decides on, what it sees beyond them on either side,
#: and windows tagged side by side.
STRIDE, MARGIN, SIDE_BY_SIDE = 448, 32, 1024
LEAST_LENGTH = 7

Span = tuple[int, int, int]


def emails(text: str) -> Iterator[tuple[int, int]]:
    at = text.find("@")
    done = 0
    while at >= 0:
        begin = at
        while begin > done and AROUND_AT.fullmatch(text, begin - 1, begin):
            begin -= 1
        done = AROUND_AT.match(text, at).end()
        yield from (m.span() for m in EMAIL.finditer(text, begin, done))
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, kind's number, end) of what the patterns find, in order."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def labels(size: int, spans: list[Span]) -> np.ndarray:
    """0 outside of spans, the kind's number plus 1 inside."""
    out = np.zeros(size, np.uint8)
    for start, kind, end in spans:
        out[start:end] = kind + 1
    return out


def training_windows(text: str) -> Iterator[tuple[bytes, bytes]]:
    """Characters and labels around each find, and of the text's middle."""
    spans = pattern_spans(text)
    x, y = codes(text), labels(len(text), spans)
    for middle in [(a + b) // 2 for a, _, b in spans] + [len(text) // 2]:
        begin = max(0, min(middle - TRAINING_LENGTH // 2, len(text) - TRAINING_LENGTH))
        a, b = (v[begin:begin + TRAINING_LENGTH] for v in (x, y))
        short = TRAINING_LENGTH - len(a)
        yield np.pad(a, (0, short), constant_values=PADDING).tobytes(), np.pad(b, (0, short)).tobytes()


def fit(docs: DataFrame) -> Tagger | None:
    """A tagger trained on the patterns' finds in a bounded sample of ``docs``:
    of documents with personal data and of all others, those whose ids have
    the smallest hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [w for t in batch.column(0).to_pylist() for w in training_windows(t or "")]
            yield pa.record_batch([*(pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)), pa.array([any(r[1]) for r in rows], pa.bool_())],
                                  ["x", "y", "found"])

    first = lambda rows, key, n: rows.orderBy(F.xxhash64(key), key).limit(n)
    ids = lambda rows: first(rows.select("doc_id").filter("doc_id is not null").distinct(), "doc_id", TRAINING_DOCUMENTS // 2)
    chosen = ids(docs).union(ids(docs.filter(F.col("text").rlike(HINT)))).distinct()
    windows = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
                           .mapInArrow(cut, "x binary, y binary, found boolean"))
    # Two hundred bytes a window, of a bounded number of them.
    sample = first(windows.filter("found"), "x", TRAINING_WINDOWS // 2).union(
        first(windows.filter("not found"), "x", TRAINING_WINDOWS // 2)).select("x", "y").toArrow()
    x, y = (np.array([np.frombuffer(v.as_py(), np.uint8) for v in c], np.uint8).reshape(-1, TRAINING_LENGTH).T for c in sample.columns)
    return Tagger(len(KINDS) + 1).train(x, y) if y.any() else None


def tag_texts(tagger: Tagger, texts: list[str]) -> list[np.ndarray]:
    """Labels of whole texts, tagged in overlapping windows of equal length."""
    points = [codes(t) for t in texts]
    out = [np.zeros(len(p), np.uint8) for p in points]
    windows = [(i, at) for i, p in enumerate(points) for at in range(0, len(p), STRIDE)]
    # Short windows together, so that few steps run over padding alone.
    windows.sort(key=lambda w: min(len(points[w[0]]) - w[1], STRIDE + MARGIN))
    for group in range(0, len(windows), SIDE_BY_SIDE):
        part = windows[group:group + SIDE_BY_SIDE]
        length = MARGIN + max(min(len(points[i]) - at, STRIDE + MARGIN) for i, at in part)
        x = np.full((len(part), length), PADDING, np.uint8)
        for row, (i, at) in zip(x, part):
            seen = points[i][max(0, at - MARGIN):at + STRIDE + MARGIN]
            row[MARGIN - min(at, MARGIN):][:len(seen)] = seen
        found = tagger.tag(np.ascontiguousarray(x.T)).T
        for row, (i, at) in zip(found, part):
            own = out[i][at:at + STRIDE]
            own[:] = row[MARGIN:MARGIN + len(own)]
    return out


def tagged_spans(text: str, tags: np.ndarray, base: list[Span]) -> Iterator[Span]:
    """Runs of one label that touch no span of ``base`` and hold a digit or @.
    Digits that a pattern has read as a card number and found false are left out."""
    if not tags.any():
        return
    cuts = np.r_[0, np.flatnonzero(np.diff(tags)) + 1, len(tags)]
    taken = sorted((a, b) for a, _, b in base)
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if tags[a] and b - a >= LEAST_LENGTH and re.search(r"[0-9@]", text[a:b]):
            while text[a].isdigit() and a and text[a - 1].isdigit():
                a -= 1
            while text[b - 1].isdigit() and b < len(text) and text[b].isdigit():
                b += 1
            if 14 <= sum(c.isdigit() for c in text[a:b]) and CARD.fullmatch(text, a, b):
                continue
            before = bisect_left(taken, (b,))
            if not before or reach[before - 1] <= a:
                yield a, int(tags[a]) - 1, b


def find_spans(texts: list[str], tagger: Tagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """The patterns' spans and all spans of each text, in order."""
    tags = tag_texts(tagger, texts) if tagger else [np.zeros(0, np.uint8)] * len(texts)
    for text, own in zip(texts, tags):
        base = pattern_spans(text)
        yield base, sorted(base + list(tagged_spans(text, own, base)))


def span_list(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


#: Texts tagged together, at most; their characters, labels and windows are in memory at once.
TEXTS_TOGETHER = 512


def tag_documents(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """doc_id, the number of pattern finds of each kind, and the lists base and
    spans (kind:start:end, joined by commas) of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 1, TEXTS_TOGETHER):
                found = list(find_spans([t or "" for t in part.column(1).to_pylist()], tagger))
                counts = [[sum(k == kind for _, k, _ in base) for base, _ in found] for kind in range(len(KINDS))]
                lists = [[span_list(f[i]) for f in found] for i in (0, 1)]
                yield pa.record_batch([part.column(0), *(pa.array(c, pa.int64()) for c in counts), *(pa.array(c, pa.string()) for c in lists)],
                                      ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + "".join(f"n_{k} long, " for k in KINDS) + "base string, spans string")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with its kind's name in place of each span."""
    out, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_documents(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with all its columns, personal data in text replaced."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, text, TEXTS_TOGETHER):
                texts = part.column(text).to_pylist()
                clean = [t and redacted(t, spans) for t, (_, spans) in zip(texts, find_spans([t or "" for t in texts], tagger))]
                yield part.set_column(text, part.schema.field(text), pa.array(clean, part.schema.field(text).type))

    return docs.mapInArrow(run, docs.schema)
