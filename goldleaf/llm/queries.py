"""The operators applied to a corpus folder's tables, whole.

Each query takes (spark, folder of Parquet tables) and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import (credentials, decontaminate, nearest, packing, phrases, pii, repeats, shingle_sets, simhash, toxicity,
                          urls, warc)
from goldleaf.sources.storage import new_run_location

#: The training folds: documents whose id's checksum leaves 0 here are held out.
FOLDS = 5
TOKENIZER = "word_bpe_49k.json"
#: Parts of the web to keep and to leave out; the longest rule that fits a url decides.
URL_RULES = [urls.Rule("com", "/", "allow"), urls.Rule("example.com", "/en/", "block"),
             urls.Rule("www.example.com", "/en/", "allow"), urls.Rule("net", "/es/", "block"), urls.Rule("net", "/fr/", "block")]
#: Every row whose id this divides is a query of the search.
QUERY_STEP = 100


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def held_out(doc_id) -> F.Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """The model learned from the labels outside the held-out fold."""
    return toxicity.fit(docs, labels.filter(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score and verdict, to filter a corpus by."""
    docs = table(spark, sf_dir, "documents")
    scores = toxicity.score_documents(docs, toxicity_model(docs, table(spark, sf_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and class of near copies."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, and of which items."""
    return decontaminate.contamination_report(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages that came earlier."""
    return repeats.remove_repeats(table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages a crawl keeps by the rules for their hosts and paths."""
    return urls.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for each query vector."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest.top_k(vectors.filter(F.col("vec_id") % QUERY_STEP == 0), vectors)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds credentials that must not be trained on."""
    return credentials.secret_report(table(spark, sf_dir, "documents"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a WARC archive of the pages holds of each, as read back from it."""
    return warc.archive_report(table(spark, sf_dir, "pages"), new_run_location(spark, "page_archive"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = table(spark, sf_dir, "documents")
    return pii.tag_documents(docs, pii.fit(docs)).select(
        "doc_id", *(f"n_{k}" for k in pii.KINDS), F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each language's phrases whose words stand together far above chance."""
    path = new_run_location(spark, "phrase_dictionary")
    phrases.chunk_dictionary(table(spark, sf_dir, "documents")).write.parquet(path)
    return phrases.collocations(spark.read.parquet(path))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near copies by the overlap of its word sequences."""
    return shingle_sets.similar_documents(table(spark, sf_dir, "documents"))
