"""From raw documents to training shards, stage by stage.

Each stage reads what the one before it wrote, so a run that loses executors repeats a stage's
tasks at most, and every stage's output can be inspected. All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_spark.llm import decontamination, language, mixing, ngram_join, sharding
from fleet_spark.operators.ranking import materialize


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sets ``lang`` to the predicted language; documents without text or letters go."""
    named = language.predicted(docs, language.fit(docs)).where(F.col("language") != language.NO_LANGUAGE)
    return named.select(*[F.col("language" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def join_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return ngram_join.without_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that hold benchmark passages."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes each source's documents as often as its target weight asks for."""
    return mixing.mix(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document in a shard and a slot of it."""
    return sharding.shard_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("n-gram Jaccard join", join_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("mixing sources", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
