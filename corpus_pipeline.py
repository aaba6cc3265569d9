"""A training corpus from raw documents: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps. ``run`` writes each stage's result to the shared folder as Parquet, so a
later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwcforge.llm import bpe, decontamination, personal_data, queries, simhash, toxicity
from dwcforge.llm.common import written
from dwcforge.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.without_toxic(docs, queries.toxicity_model(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.remove_overlap(docs, read_table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redact(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the token ids of their texts."""
    return bpe.encode_text(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded corpus of the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
