"""The corpus queries and the pipeline over a small folder of tables, every
column against a plain version. All texts, credentials and personal data are
made up for the test."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from goldleaf.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PIECES = ["+1 (202) 555-0123", "+49 30 1234", "4111 1111 1111 1111", "4111-1111-1111-1112", "30569309025904", "a.b@c.example.org", "@", "x@y",
          "1.2.3.4", ".5", "300.1.1.1", "0001.2.3.4", "é", "😀", "\n", " ", " ", " ", "-", "+", ".", "(", "7", "token: ", "API_key=\"", "Secret:",
          "password = '", "abcdefghijkl", "abc/def+ghi=.", "AKIA" + "B7" * 8, "AKIA", "0a1b" * 4, "9f", "ſecret=", "Word", "word"]
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}
SECRETS = {
    "assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16)}


def digits(m: re.Match) -> str:
    return re.sub("[^0-9]", "", m[0])


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def finds(text: str, patterns: dict) -> tuple[list[int], str]:
    """The number of finds of each kind, and all of them as kind:start:end."""
    found = [(m.start(), i, m.end(), kind) for i, (kind, (p, good)) in enumerate(patterns.items()) for m in re.finditer(p, text) if good(m)]
    counts = Counter(f[3] for f in found)
    return [counts[k] for k in patterns], ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    out = [None, "", " \t\n", "Ünï", "two words"]
    out += ["".join(rng.choices(PIECES, k=rng.randint(3, 40))) for _ in range(300)]
    for _ in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(90)]
        out += [" ".join(words), " ".join(words), " ".join(words[:89] + ["Other"]), " ".join(words[30:60] + [f"v{rng.random()}" for _ in range(40)])]
    out += [f"calm talk number{i} of rivers " + "grumbold" * (i % 3 == 0) for i in range(150)]
    return dict(enumerate(out, 1))


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    urls = ["http://Example.com/en/x", "https://www.example.com/en/?a", "http://sub.www.EXAMPLE.com/en/", "http://example.com/en", "http://a.net/es/1",
            "http://net/fr/", "http://a.net/es?/es/", "http://xnet/fr/", "ftp://b.com#/en/", "no scheme.com/", None, "", "x://", "http://com", "http://com/"]
    long = "<p>é" + "same " * 40
    html = [long, None, "", "short", "short", long, "<b>" + "x" * 97, "<b>" + "x" * 96, "<b>" + "x" * 97]
    return [(i, u, html[i % len(html)]) for i, u in enumerate(urls * 2, 1)]


@pytest.fixture(scope="module")
def folder(spark, texts, pages, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    save([(i, t, "en", "web", None if t is None else len(t)) for i, t in texts.items()],
         "doc_id long, text string, lang string, source string, n_chars int", "documents")
    save([(i, int("grumbold" in (t or ""))) for i, t in texts.items()], "doc_id long, toxic int", "labels")
    save(list(items(texts).items()), "item_id string, text string", "benchmark")
    save(pages, "page_id long, url string, html string", "pages")
    return path


def items(texts: dict) -> dict[str, str | None]:
    passage = next(t for t in texts.values() if re.match("w[0-9]", t or "")).split()
    return {"b10": " ".join(passage[5:30]).upper(), "b9": " ".join(passage[20:32]), "c": "two WORDS", "d": None, "e": "--", "f": "never seen here"}


def rows(df) -> dict[int, tuple]:
    found = [tuple(r) for r in df.collect()]
    out = {r[0]: r[1:] for r in found}
    assert len(out) == len(found)
    return out


def test_toxicity(spark, folder, texts):
    found = rows(queries.toxicity_scores(spark, folder).select("doc_id", "held_out", "score", "predicted"))
    assert found.keys() == texts.keys()
    for i, (held_out, score, predicted) in found.items():
        assert held_out == (crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1
        assert predicted == (score >= 0.5) == ("grumbold" in (texts[i] or ""))


def test_fingerprints(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        h = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]).encode(), 42) for k in range(max(len(words) - 2, min(len(words), 1)))]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    ids, values = np.array(list(prints)), np.array(list(prints.values()), np.uint64)
    near, label = np.bitwise_count(values[:, None] ^ values) <= 3, ids
    while (label != (now := np.where(near, label, ids.max()).min(axis=1))).any():
        label = now
    found = rows(queries.near_duplicate_classes(spark, folder).select("doc_id", "fingerprint", "component_id"))
    assert found == {i: (f"{prints[i]:016x}", c) for i, c in zip(ids.tolist(), label.tolist())}


def test_packing(spark, folder, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids, at = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096


def test_url_verdicts(spark, folder, pages):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow", ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    want = {}
    for i, url, _ in pages:
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host):])[0], host.translate(LOWER)
        fit = [(len(h + p), h + p, v) for (h, p), v in rules.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        want[i] = (host, path, *(max(fit)[1:] if fit else (None, "allow")))
    assert rows(queries.url_verdicts(spark, folder).select("page_id", "host", "path", "rule", "verdict")) == want


def test_contamination(spark, folder, texts):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, text in items(texts).items():
        words = split(text)
        for k in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[k:k + 10])].add(item)
    want = {}
    for i, text in texts.items():
        words, hit, named = split(text), set(), set()
        for window, of in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    named |= of
        want[i] = (len(words), len(hit), len(named), sha(",".join(sorted(named))), bool(hit))
    assert sum(w[4] for w in want.values()) >= 4
    found = queries.contaminated_documents(spark, folder).select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert rows(found) == want


@pytest.mark.parametrize(("query", "patterns"), [(queries.secret_spans, SECRETS), (queries.personal_data, PATTERNS)])
def test_pattern_finds(spark, folder, texts, query, patterns):
    found = rows(query(spark, folder).select("doc_id", *(f"n_{k}" for k in patterns), "base_sha256", "spans"))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        counts, base = finds(text or "", patterns)
        assert found[i][:-1] == (*counts, sha(base)), (text, base, found[i])
        assert set(base.split(",")) <= set(found[i][-1].split(",")) or not base


def test_archive(spark, folder, pages):
    payloads = {i: (html or "").encode() for i, _, html in pages}
    first = {p: i for i, p in sorted(payloads.items(), reverse=True)}
    want = {i: (len(p), sha256(p).hexdigest(), *(("revisit", first[p]) if len(p) >= 100 and first[p] != i else ("response", None)))
            for i, p in payloads.items()}
    assert rows(queries.page_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) == want


def test_repeated_passages(spark, folder, texts):
    seen, want = {}, {}
    for i, text in sorted(texts.items()):
        words, gone = re.findall("[^\x20\x09-\x0d]+", text or ""), set()
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k:k + 20]), (i, k)) != (i, k):
                gone.update(range(k, k + 20))
        want[i] = (len(words), len(gone), sha(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert rows(queries.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256")) == want


def test_pipeline_keeps_clean_documents_once(spark, folder, texts):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    first = rows(queries.near_duplicate_classes(spark, folder).select("doc_id", "component_id"))
    leaked = rows(queries.contaminated_documents(spark, folder).select("doc_id", "contaminated"))
    clean = {i for i, t in texts.items() if "grumbold" not in (t or "")}
    groups = defaultdict(set)
    for i in clean:
        groups[first[i][0]].add(i)
    # One document stands for each group, unless it holds a benchmark's passage.
    assert all(len(kept & g) == 1 or leaked[min(g)][0] and not kept & g for g in groups.values() if len(g) < 3)
    assert kept <= clean and not any(leaked[i][0] for i in kept)
