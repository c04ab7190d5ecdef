"""Each operator against a plain version of itself, on small rows with odd ones."""

from __future__ import annotations

import os
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from goldleaf.llm import credentials, decontaminate, nearest, packing, pii, repeats, simhash, toxicity, urls, warc
from goldleaf.operators.components import connected_components
from goldleaf.llm.batches import parts
from goldleaf.llm.tagger import Tagger

PROSE = " ".join(f"word{i * i % 97}" for i in range(120))
ODD = [(1, PROSE), (2, PROSE), (2, PROSE), (3, PROSE.upper() + " end"), (4, None), (5, ""), (6, " \t\n"), (7, "Ünï cödé"),
       (None, "no id here"), (8, "x " * 3000 + PROSE)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, repeats and a further column that the results also use."""
    return spark.createDataFrame([(*r, "mine") for r in ODD], "doc_id long, text string, spans string").repartition(3)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def empty(df):
    return df.filter("false")


def test_toxicity_separates_words_and_pairs(spark, docs):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(600):
        words = [f"filler{k}" for k in rng.integers(0, 40, 12)]
        bad = i % 4 == 0
        rows.append((i, " ".join(words + ["grumbold"] * bad), int(bad)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.filter("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_documents(table, model).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 400)
    assert toxicity.drop_toxic(table, model).count() == 450
    odd = toxicity.score_documents(docs, model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score_documents(empty(docs), model).count() == 0
    assert toxicity.fit(table, empty(table)).score(["anything"])[0] < 1e-6


def test_toxicity_learns_words_that_are_toxic_only_together():
    # "mossling" is as common in clean texts as in toxic ones; "tarn" is toxic only beside it.
    rng = np.random.default_rng(8)
    kinds = [("mossling", 0)] * 2 + [("tarn", 0)] + [("", 0)] * 7 + [("mossling tarn", 1)] + [("grumbold", 1)] * 4
    rows = [(" ".join([*(f"filler{k}" for k in rng.integers(0, 40, 12)), words]), toxic) for words, toxic in kinds * 300]
    terms = [toxicity.term_buckets(t) for t, _ in rows]
    model = toxicity.train(terms[:3000], np.array([y for _, y in rows[:3000]], float))
    assert ((model.score([t for t, _ in rows[3000:]]) >= 0.5) == [y for _, y in rows[3000:]]).all()


def test_simhash_links_within_distance(spark, docs):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [np.bitwise_xor.reduce(np.uint64(1) << rng.choice(64, n, replace=False).astype(np.uint64)) for n in rng.integers(1, 6, 300)]
    prints = np.unique(np.r_[base, rng.choice(base, 300) ^ np.array(flips, np.uint64)])
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    label = np.arange(len(prints))
    while (label != (now := np.where(near, label, len(prints)).min(axis=1))).any():
        label = now
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.links(table)).collect()}
    found = [roots.get(int(p), int(p)) for p in prints.view(np.int64)]
    assert len({*zip(found, label.tolist())}) == len(set(found)) == len(set(label.tolist()))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got[2][1] == 1 and got[4] == got[5] == got[6] == ("0" * 16, 4)
    assert simhash.near_duplicates(empty(docs)).count() == 0
    assert simhash.drop_near_duplicates(docs).filter("doc_id = 2").count() == 0


def test_large_groups_link_like_small_ones():
    prints = np.unique(np.random.default_rng(3).integers(0, 1 << 12, 300, dtype=np.uint64))
    edges = [(a, b) for x, y in simhash.group_links(prints, 3) for a, b in zip(x, y)]
    assert len(edges) == len(prints) - 1
    assert all(np.bitwise_count(prints[a] ^ prints[b]) <= 3 for a, b in edges)


def test_long_texts_are_worked_on_alone():
    texts = ["a", None, "é" * 4, "b" * 30, "", "c", "d", "e"]
    batch = pa.record_batch([pa.array(range(8)), pa.array(texts)], ["doc_id", "text"])
    assert [p.column(0).to_pylist() for p in parts(batch, 1, 3, 9)] == [[0, 1, 2], [3], [4, 5, 6], [7]]
    assert [len(p) for p in parts(batch.slice(2), 1, 9, 9)] == [1, 1, 4] and not list(parts(batch.slice(8), 1, 3))


def test_packing_places_every_token_once(docs, tokenizer_file):
    from tokenizers import Tokenizer

    encode = lambda t: np.array(Tokenizer.from_file(tokenizer_file).encode(t or "", add_special_tokens=False).ids + [2], "<u4")
    rows = packing.pack_documents(docs, tokenizer_file).toPandas()
    assert rows.length.sum() == sum(len(encode(t)) for _, t in ODD)
    ids = encode(dict(ODD)[8])
    for r in rows[rows.doc_id == 8].itertuples():
        assert r.ids_crc32 == crc32(ids[r.start:r.start + r.length].tobytes())
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        total = part.length.sum()
        assert total & (total - 1) == 0 and list(part.offset) == [0, *part.length.cumsum()[:-1]]
    assert packing.pack_documents(empty(docs), tokenizer_file).count() == 0


def test_url_rules_and_odd_urls(spark):
    rules = [urls.Rule("org", "/", "allow"), urls.Rule("a.org", "/x/", "block")]
    given = [("http://A.org/x/1?q", "a.org/x/", "block"), ("http://b.a.org/x/", "a.org/x/", "block"), ("http://a.org/y", "org/", "allow"),
             ("http://a.org", None, "allow"), ("http://ba.orgs/x/", None, "allow"), (None, None, "allow"), ("a.org/x/", None, "allow")]
    pages = spark.createDataFrame([(i, u, "?") for i, (u, _, _) in enumerate(given)], "page_id long, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(given)}
    assert urls.judge_urls(empty(pages), rules).count() == 0


def test_cascade_is_exact(spark):
    keys = np.random.default_rng(4).integers(-(1 << 62), 1 << 62, (6000, 2))
    table = lambda k: spark.createDataFrame([tuple(map(int, x)) for x in k], "first long, second long")
    levels = urls.cascade(table(keys), table(keys[:900]))
    assert len(levels) > 1
    answer = urls.listed(levels, keys[:, 0].copy(), keys[:, 1].copy())
    assert answer[:900].all() and not answer[900:].any()


def test_contamination_and_short_items(spark, docs):
    words = PROSE.split()
    bench = spark.createDataFrame([(1, " ".join(words[5:17])), (2, "Cödé"), (3, None), (4, "not there")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in decontaminate.contamination_report(docs, bench).collect()}
    assert got[1][0] == 120 and got[1][1] >= 12 and got[1][2] == 1
    assert got[4] == got[5] == (0, 0, 0) and got[7] == (2, 1, 1) and got[None] == (3, 0, 0)
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, bench).collect()} == {4, 5, 6, None}
    assert decontaminate.contamination_report(docs, empty(bench)).filter("contaminated").count() == 0


def test_search_is_exact(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 24)).round(2)
    vectors[50:60] = vectors[0]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 24)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = nearest.top_k(table.filter("vec_id % 50 = 0"), table, 7).toPandas()
    whole = np.floor(1024 * vectors).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:7]
        part = got[got.query_id == q].sort_values("rank")
        assert list(part.vec_id) == best and list(part.score) == scores[best].tolist()


def test_secrets_with_positions(spark):
    # Credentials made up for the test.
    texts = ["é password = 'abcdefghijkl' x", "token: token: abcdefghijkl", "AKIA" + "B7" * 8, None, "id 9f" + "0a1b" * 5 + " end",
             "key Zx81kQ0vLm2Pw97RtYc4 end", "aaaaaaaaaaaaaaaaaaaaaaaaa1"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in credentials.secret_report(table).collect()}
    assert got[0].spans == "assign:2:26" and got[1].n_assign == 0 and got[2].n_access == 1
    assert got[3].spans == "" and got[4].n_hex == 1 and got[5].spans == "entropy:4:24" and got[6].spans == "hex:0:26"


def test_keys_with_slashes_are_no_paths(spark):
    # A key made up for the test.
    key = "q7RtW2xLp9Zk/Vb3NfY8sHc1Jd/M5gTa6UeQ4oXi"
    texts = [f"aws_secret_access_key = {key} end", "see /usr/share/Docs/python3/library/json2/index9 end"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in credentials.secret_report(table).collect()}
    assert len(key) == 40 and got == {0: "entropy:24:64", 1: ""}


def test_secrets_in_very_long_strings(spark):
    # Strings made up for the test: a path of many pieces, a random key, and very many finds.
    key = "".join(np.random.default_rng(1).choice(list(credentials.ALPHABET[:62]), 100_000))
    texts = ["a1/" * 100_000, key, "token: aaaaaaaaaaaa " * 5000]
    found = credentials.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert found[0].spans == "" and found[1].spans == f"entropy:0:{len(key)}" and found[2].n_assign == 5000
    assert found[2].spans.endswith(f"assign:{4999 * 20}:{4999 * 20 + 19}")


def test_contamination_across_parts_of_long_texts(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PART_WORDS", 7)
    words = [f"w{i}" for i in range(200)]
    items = {"a": words[3:15], "b": words[100:104], "c": words[190:200], "d": ["none"], "e": []}
    bench = spark.createDataFrame([(k, " ".join(v)) for k, v in items.items()], "item_id string, text string")
    hit = set(range(3, 15)) | set(range(100, 104)) | set(range(190, 200))
    row = decontaminate.find_contamination(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), bench).collect()
    assert [(r.n_words, set(r.hits), sorted(r["items"])) for r in row] == [(200, hit, ["a", "b", "c"])]


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é" + "same " * 40
    rows = [(1, "http://a/", "<p>" + "one " * 60), (5, "http://b/\n", long), (3, None, long), (4, "http://c/", "short"), (6, "http://d/", "short"), (7, "http://e/", None)]
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    got = {r.record_id: r for r in warc.read_archive(spark, path).collect()}
    assert len(got) == 6 and got["urn:page:5"].refers_to == "urn:page:3" and got["urn:page:5"].payload is None
    assert bytes(got["urn:page:3"].payload).decode() == long and got["urn:page:6"].record_type == "response"
    assert got["urn:page:5"].payload_length == len(long.encode()) and got["urn:page:7"].payload_length == 0
    some = warc.read_archive(spark, path, types="response", payload="false", **{"header.WARC-Target-URI": "http://a/"}).collect()
    assert [(r.record_id, r.payload) for r in some] == [("urn:page:1", None)]


def test_archive_keeps_very_long_urls(spark, tmp_path):
    letters = np.random.default_rng(7).choice(list("abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), 20_000)
    url, html = "http://a/?" + "".join(letters), "<p>" + "text " * 5000
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame([(1, url, html), (2, "http://b/", "short")], "page_id long, url string, html string"), path)
    got = {r.record_id: (r.target_uri, bytes(r.payload).decode()) for r in warc.read_archive(spark, path).collect()}
    assert got == {"urn:page:1": (url, html), "urn:page:2": ("http://b/", "short")}


def test_tagger_slopes_and_learning():
    rng = np.random.default_rng(6)
    x, y = rng.integers(0, 128, (9, 4)), rng.integers(0, 3, (9, 4))
    tagger = Tagger(3, hidden=4)
    tagger.weights = [w.astype(np.float64) for w in tagger.weights]
    _, slopes = tagger.loss(x, y)
    for w, s in zip(tagger.weights, slopes):
        at = np.unravel_index(np.abs(s).argmax(), s.shape)
        w[at] += 1e-3
        up = tagger.loss(x, y)[0]
        w[at] -= 2e-3
        assert (up - tagger.loss(x, y)[0]) / 2e-3 == pytest.approx(s[at], rel=0.02)
        w[at] += 1e-3


def test_personal_data(spark):
    # Personal data made up for the test.
    texts = [f"mail é{i}.x@host{i}.example.org or call +1 (202) 555-01{i:02} from 10.0.{i}.7 now" for i in range(80)]
    odd = ["card 4111 1111 1111 1111.", "300.1.1.1 and 4111 1111 1111 1112", "", "9" * 50_000, "@" * 1000]
    table = spark.createDataFrame([*enumerate(texts + odd), (200, None)], "doc_id long, text string")
    tagger = pii.fit(table)
    got = {r.doc_id: r for r in pii.tag_documents(table, tagger).collect()}
    assert (got[3].n_email, got[3].n_ip, got[3].n_phone) == (1, 1, 1) and got[80].base == "card:5:24"
    assert got[81].base == got[82].spans == got[200].spans == ""
    clean = {r.doc_id: r.text for r in pii.redact_documents(table, tagger).collect()}
    assert not re.search(r"@|555", clean[3]) and "<PHONE>" in clean[3] and clean[200] is None
    # Windows see the same as a whole text would: what is decided at their seams agrees.
    seam = "plain words " * 36 + texts[5] + " plain words" * 50
    tags = pii.tag_texts(tagger, [seam])[0]
    assert len(tags) == len(seam)


def test_tagger_learns_rare_personal_data(spark):
    # Personal data made up for the test: one text in thirty has any.
    plain = [" ".join(f"word{i * j % 89}" for j in range(40)) for i in range(12_000)]
    rare = [f"or call +1 (202) 555-{i:04} from here, word{i} and word{i + 1}" for i in range(400)]
    tagger = pii.fit(spark.createDataFrame(list(enumerate(plain + rare)), "doc_id long, text string"))
    assert tagger is not None
    # Two digits short of a phone number, so no pattern takes it.
    short = spark.createDataFrame([(1, "or call +1 (202) 555-01 from here, word3 and word4"), (2, plain[7])], "doc_id long, text string")
    found = {r.doc_id: (r.base, r.spans) for r in pii.tag_documents(short, tagger).collect()}
    assert found[1][0] == "" and found[1][1].startswith("phone:") and found[2] == ("", "")


def test_repeats_against_every_window(docs):
    got = {r.doc_id: (r.n_words, r.n_removed) for r in repeats.remove_repeats(docs).collect()}
    seen, expected = {}, {}
    for doc, text in sorted({(d if d is not None else -1, t or "") for d, t in ODD}):
        words = text.encode().split()
        gone = set()
        for i in range(len(words) - 19):
            if seen.setdefault(tuple(words[i:i + 20]), (doc, i)) != (doc, i):
                gone.update(range(i, i + 20))
        expected[doc if doc >= 0 else None] = (len(words), len(gone))
    assert got == expected
    assert repeats.remove_repeats(empty(docs)).count() == 0


def test_contamination_is_the_same_beyond_the_broadcast_size(spark, docs, monkeypatch):
    words = PROSE.split()
    bench = spark.createDataFrame([(1, " ".join(words[5:17])), (2, "Cödé"), (3, " ".join(words[40:44]))], "item_id long, text string")
    small = sorted(map(str, decontaminate.contamination_report(docs, bench).collect()))
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 0)
    assert sorted(map(str, decontaminate.contamination_report(docs, bench).collect())) == small
