"""Ready-made runs of the operators over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwcforge.sources import read_table

from . import (
    bpe,
    decontamination,
    personal_data,
    quality,
    ranking,
    secrets,
    sharding,
    simhash,
    token_files,
    toxicity,
    vectors,
)
from .common import written


def decontaminate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages held by each document: word counts and a digest of the items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the corpus's token files, and a checksum of its ids."""
    return token_files.tokens_on_disk(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document after a random shuffle into 40 shards."""
    placed = sharding.shards_on_disk(read_table(spark, folder, "documents"), 40)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's links to others of its label, and its near-duplicate group."""
    return vectors.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document; a document is a repository and its source the owner."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    found = secrets.find_secrets(docs, repository="doc_id", owner="source")
    count = {
        f"n_{kind}": F.expr(f"cast(size(filter(secrets, s -> s.kind = {i})) as bigint)")
        for i, kind in enumerate(secrets.KINDS)
    }
    named = secrets.KINDS.index("opaque")
    return found.withColumns(count).select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(secrets.span_list(f"filter(secrets, s -> s.kind < {named})"), 256).alias("base_sha256"),
        secrets.span_list("secrets").alias("spans"),
        F.expr("cast(size(filter(secrets, s -> s.live)) as bigint)").alias("n_live"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind and the places."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs)
    count = {
        f"n_{kind}": F.expr(f"cast(size(filter(personal_data, s -> s.kind = {i})) as bigint)")
        for i, kind in enumerate(personal_data.KINDS)
    }
    return found.select("doc_id", "personal_data").withColumns(count).select(
        "doc_id", *count,
        F.sha2(personal_data.span_list(f"filter(personal_data, s -> s.kind < {personal_data.ALWAYS})"), 256).alias("base_sha256"),
        personal_data.span_list("personal_data").alias("spans"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """The model of two thirds of the labels; the third whose id has CRC-32 1 modulo 3 is held out."""
    return toxicity.learn(docs, labels.filter(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, and whether its label was held out of training."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranking.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, and whether its label was held out of training."""
    docs = read_table(spark, folder, "documents")
    statistics = written(quality.text_statistics(docs, keep=["doc_id"]), "text-statistics")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.learn(statistics, read_table(spark, folder, "labels").filter(~held_out))
    return quality.score_quality(statistics, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )
