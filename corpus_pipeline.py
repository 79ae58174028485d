"""From raw documents to a training corpus: clean, unique, mixed and in shards.

Each stage takes the documents that the one before it kept. ``run`` writes each
stage's result to the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm.decontamination import contamination
from ledgerscope.llm.mixing import mix_sources
from ledgerscope.llm.near_duplicates import near_duplicates
from ledgerscope.llm.sharding import kd_shards
from ledgerscope.llm.toxicity import toxicity
from ledgerscope.workspace import materialize

#: Text bytes in a shard, about.
SHARD_BYTES = 32 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier ordinary than toxic, judged by what ``labels`` marks."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = toxicity(docs, labels, score_col="toxicity__")
    return scored.filter("toxicity__ < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of every group of near duplicates. Documents without an id stay."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies.distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark. Documents without an id stay."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("contaminated")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mixture. Those of small sources occur again where their weight asks for it."""
    return mix_sources(docs).orderBy("position").select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``shard``, each shard's documents together."""
    places = kd_shards(docs, target_bytes=SHARD_BYTES).groupBy(F.col("doc_id").alias("id__"), "text_crc32")
    places = places.agg(F.min("shard").alias("shard"))  # repeats of a document under several sources stay one row each
    digest = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    same = F.col("doc_id").eqNullSafe(F.col("id__")) & (digest == F.col("text_crc32"))
    return docs.join(places, same).select(*docs.columns, "shard").repartition("shard").sortWithinPartitions("shard")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
