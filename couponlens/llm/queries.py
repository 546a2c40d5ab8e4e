"""The operators applied to the tables of a data folder: ``documents``, ``labels`` and ``pages``.

Every function has the form ``query(spark, data_dir) -> DataFrame``, reads its
whole table and returns a row for each of the table's rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.llm import (
    byte_pairs,
    exact_copies,
    fertility,
    importance,
    mixing,
    near_copies,
    page_text,
    partial_matching,
    prefix_forest,
    repeated_passages,
    trusted_language,
    url_rules,
    word_frequencies,
)
from couponlens.sources.tables import load_table

#: Listed canonical URLs: host, path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

#: One document in so many does not train the language model, by a checksum of its id.
FOLDS, HELD_OUT_FOLD = 7, 2


def byte_pair_ranks() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, for a corpus without menus, adverts and comments."""
    return page_text.extract_text(load_table(spark, data_dir, "pages"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which one of them to keep."""
    return exact_copies.exact_copies(load_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with fixed source weights takes."""
    return mixing.mix_sources(load_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return near_copies.near_copies(load_table(spark, data_dir, "documents"), size=4, percent=85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, tokeniser fertility and a verdict for each document."""
    return fertility.measure_quality(load_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the text that the ids decode to."""
    docs = load_table(spark, data_dir, "documents")
    return byte_pairs.encode_texts(docs, byte_pair_ranks(), packed=True, decoded=True).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def trusted_language_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of those labelled good and not toxic, and whether it is usual."""
    trusted = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = load_table(spark, data_dir, "labels").select("doc_id", trusted.alias("trusted"))
    return trusted_language.classify(load_table(spark, data_dir, "documents"), labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages a list of canonical URLs allows or blocks."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(load_table(spark, data_dir, "pages"), rules)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of each document, by word counts and by byte contexts of the documents not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD, F.lit(False))
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    training = docs.where("not held_out")
    model, also = partial_matching.train(training), {}
    if isinstance(model, partial_matching.ContextTrie):
        also["score"] = partial_matching.scorer(spark, model)
    else:
        docs = partial_matching.add_score(docs, model)
    return word_frequencies.add_word_score(docs, training, also=also).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that an earlier one has."""
    cleaned = repeated_passages.remove_repeated_passages(load_table(spark, data_dir, "documents"), digest=True)
    return cleaned.withColumnRenamed("kept_text", "kept_sha256")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn towards the words of the benchmark texts."""
    return importance.resample(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return prefix_forest.nearest(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
