"""From raw documents to token ids: filter, remove copies, mix sources, encode.

Each stage is ``stage(spark, docs, data_dir) -> DataFrame``. It works on all
rows that the stage before it left, and all but the last return the columns
they were given. Documents are expected to have different ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couponlens.llm.byte_pairs import encode_texts
from couponlens.llm.exact_copies import without_copies
from couponlens.llm.fertility import good_documents
from couponlens.llm.mixing import mix_sources
from couponlens.llm.near_copies import near_copies
from couponlens.llm.queries import byte_pair_ranks
from couponlens.llm.storage import stored, unused
from couponlens.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return good_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest id."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its runs of five words: the one with the smallest id."""
    groups, id_ = near_copies(docs, size=5, percent=80), unused("kept_id", docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias(id_))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col(id_)), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, or up to three times."""
    id_, times, copy = (unused(name, docs) for name in ("taken_id", "times", "copy"))
    taken = mix_sources(docs).where("taken > 0")
    copies = taken.groupBy(F.col("doc_id").alias(id_)).agg(F.max((F.col("taken") / F.col("size")).cast("int")).alias(times))
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col(id_)))
    return repeated.withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the SHA-256 of the text they decode to: doc_id, n_tokens, ids, decoded_sha256."""
    encoded = encode_texts(docs, byte_pair_ranks(), decoded=True)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", filter_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next one reads it."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
