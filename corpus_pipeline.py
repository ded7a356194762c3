"""Build a training corpus from a table of documents, in five stored stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written before the next stage reads it. All stages but the last return the
columns of the documents they were given.

NULL texts and texts of under 50 words leave in the first stage. Every later
stage takes empty tables, repeated texts and further columns as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import decontamination, lines, mixing, near_duplicates, quality, toxicity
from tidewell.llm.queries import DOMAIN_TARGETS, labelled_domains
from tidewell.llm.storage import stored


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.keep_good(docs, toxic_terms=toxicity.learn(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that an earlier document has; drop documents that consist of such lines."""
    out = lines.deduplicate_lines(docs)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.decontaminate(docs, benchmark)


def weigh_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document the rate that meets the target mix; rate 0 leaves it out.

    A ``sampling_rate`` of an earlier run is replaced.
    """
    docs = docs.drop("sampling_rate")
    rates = mixing.mix(docs, labelled_domains(spark, folder), DOMAIN_TARGETS).where("rate > 0")
    chosen = rates.select(F.col("doc_id").alias("_doc"), F.col("rate").alias("sampling_rate"))
    return docs.join(chosen, docs["doc_id"] == chosen["_doc"]).drop("_doc")


STAGES = [
    ("quality rules", keep_quality),
    ("line deduplication", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("domain mixture", weigh_domains),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
