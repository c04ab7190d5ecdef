"""Phrases, near duplicates and spelling variants against brute force on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from goldleaf.llm import phrases, shingle_sets, spellings

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies at every distance, repeats and odd rows, with a column of a clashing name."""
    rng = random.Random(3)
    words = ["Haus", "tree", "Über", "lamp", "river", "stone", "cloud", "x1", "größer", "window"]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(6)]
    texts = [None, "", " \t\n", "Haus", "haus", "tree\tlamp", "a.b,,c", "... !", "lone river " * 3000]
    for text in base:
        own = text.split()
        for edits in (0, 0, 1, 1, 2, 3, 4, 6, 9):
            changed = list(own)
            for at in rng.sample(range(60), edits):
                changed[at] = rng.choice(words) + rng.choice(["", ".", ", ", "q"])
            texts.append(" ".join(changed))
    rows = [(i, t, rng.choice(["de", "en", None]), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20]], "doc_id long, text string, lang string, component_id int")


def shingles(text: str | None) -> frozenset:
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return frozenset(tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1))))


def test_near_duplicates_against_all_pairs(docs):
    rows = docs.collect()
    sets = {r.doc_id: shingles(r.text) for r in rows}
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 85 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert len(set(root.values())) < len(root) - 6
    want = Counter((r.doc_id, len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id) for r in rows)
    assert Counter(map(tuple, shingle_sets.similar_documents(docs).collect())) == want
    assert shingle_sets.similar_documents(docs.limit(0)).collect() == []


def test_parts_of_large_groups_meet(docs, monkeypatch):
    whole = Counter(map(tuple, shingle_sets.similar_documents(docs).collect()))
    monkeypatch.setattr(shingle_sets, "BUCKET_MEMBERS", 3)
    monkeypatch.setattr(shingle_sets, "CLUSTER_SHINGLES", 150)
    assert Counter(map(tuple, shingle_sets.similar_documents(docs).collect())) == whole


def test_bands_find_the_least_similar_links():
    rng = np.random.default_rng(5)
    for _ in range(200):
        common, own = rng.integers(0, 1 << 63, 170, np.uint64), rng.integers(0, 1 << 63, 30, np.uint64)
        one, two = (shingle_sets.minhashes(np.r_[common, part]) for part in (own[:15], own[15:]))
        assert (shingle_sets.band_keys(one) == shingle_sets.band_keys(two)).any()
        bits = np.bitwise_count(shingle_sets.odd_sketch(one) ^ shingle_sets.odd_sketch(two)).sum()
        assert bits <= shingle_sets.most_differing_bits(85)


def brute_collocations(rows, least: int, reported: int) -> set[tuple]:
    counts, totals, out = defaultdict(Counter), Counter(), set()
    for r in rows:
        lang = r.lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (r.text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        often = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= c[p[i:i + k]]}
        found = []
        for p in often.keys() - inside:
            score, k = min((1000 * c[p] * totals[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:reported], 1)}
    return out


@pytest.mark.parametrize(("least", "reported"), [(2, 2000), (5, 7)])
def test_collocations_against_every_phrase(docs, least, reported):
    found = phrases.collocations(phrases.chunk_dictionary(docs), least, reported).collect()
    assert {tuple(r) for r in found} == brute_collocations(docs.collect(), least, reported)
    assert len(found) == len({(r.lang, r["rank"]) for r in found})


def test_chunks_own_every_word_once():
    text = "One two, three " + " ".join(f"w{i % 37}" for i in range(500)) + ". end"
    own, chunks = phrases.parse([text])
    assert sum(own) == len(re.findall("[^ ,.]+", text))
    assert len(own) > 10 and all(n <= len(c.split()) <= n + 4 for n, c in zip(own, chunks.to_pylist()))


def test_scores_beyond_64_bits(spark):
    huge = 10 ** 13
    dictionary = spark.createDataFrame([("en", 4, "a b c d", huge), ("en", 1, "z", 1)], "lang string, own int, chunk string, n long")
    found = [(r.phrase, r.a, r.n, r.score) for r in phrases.collocations(dictionary).collect()]
    assert found == [("a b c d", huge, 4 * huge + 1, 1000 * huge * (4 * huge + 1) // huge ** 2)]


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_against_all_pairs(spark):
    # Words made up for the test, with slips at every place.
    counts = {"entfernung": 900, "schönheit": 400, "aaaaaaaa": 50, "aaaaaaa": 5, "aaaaaab": 5}
    for word in ("entfernung", "schönheit"):
        for i in range(len(word)):
            counts |= {word[:i] + word[i + 1:]: 3 + i, word[:i] + "x" + word[i:]: 30, word[:i] + "é" + word[i + 1:]: 2}
    found = {r.word: r for r in spellings.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found.keys() == counts.keys()
    forms = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 10 * n:
            forms[word] = best
        assert (found[word].n_near, found[word].form, found[word].form_n) == (len(others), forms.get(word), counts.get(forms.get(word)))
    for word in counts:
        root = word
        while root in forms:
            root = forms[root]
        assert found[word].root == root


def test_words_of_odd_texts(spark):
    df = spark.createDataFrame([(None,), ("",), ("Straßen×bahn ABCdefgh1abcdefgh",)], "text string")
    assert [r[0] for r in df.select(spellings.runs_of_letters(F.col("text"))).collect()] == [None, [], ["straßen×bahn", "abcdefgh", "abcdefgh"]]
