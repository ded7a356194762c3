"""The operators applied to whole tables: each function takes a session and a table folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import (decontamination, language, lines, manifest, mixing, mixture_scores,
                          near_duplicates, privacy, quality, repeated_passages, shards, spelling,
                          toxicity, warc)
from tidewell.llm.decontamination import LOWER, UPPER
from tidewell.llm.storage import scratch_path

# Parts of the training mix: mostly good text, little of the rest.
DOMAIN_TARGETS = {"good": 0.95, "poor": 0.04, "toxic": 0.01}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of benchmark items in every document."""
    return decontamination.contamination_report(_table(spark, folder, "documents"),
                                                _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return privacy.personal_data(_table(spark, folder, "documents"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements, failed rules and verdict of every document."""
    docs = _table(spark, folder, "documents")
    return quality.report(docs, toxic_terms=toxicity.learn(docs, _table(spark, folder, "labels")))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, a tenth of them kept out of training."""
    return mixture_scores.score_texts(_table(spark, folder, "documents"), folds=10, held_out=0)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"),
                                                 "lang_pred", "score", "ambiguous")


def web_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back, with payload digests and revisits."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path, least_bytes=0)
    return warc.capture_report(warc.assemble_captures(warc.read_records(spark, path)))


def domain_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Domain memberships of every document and the rate that meets the target mix."""
    return mixing.mix(_table(spark, folder, "documents"), labelled_domains(spark, folder),
                      DOMAIN_TARGETS)


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The labels table as one domain per document: toxic, good or poor."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good")
              .when(F.col("quality") == 0, "poor"))
    return _table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def passages_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digest of every document without passages of 200 bytes that occur elsewhere."""
    cut = repeated_passages.cut_repeats(_table(spark, folder, "documents"), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that repeat an earlier one, exactly or nearly."""
    return lines.deduplicate_lines(_table(spark, folder, "documents")).select(
        "doc_id", F.size("lines_equal").cast("long").alias("n_equal"),
        F.size("lines_near").cast("long").alias("n_near"), "text")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document whose 3-word shingles overlap by 90 percent or more."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"),
                                                 size=3, percent=90)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest tree over all documents, tried on a fifth of them with lower-cased texts."""
    docs = _table(spark, folder, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.when(tampered, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf_digest(*fields, "text").alias("leaf"),
                         manifest.leaf_digest(*fields, lowered).alias("seen"))
    return (manifest.manifest(leaves, "source", ["doc_id"])
            .withColumn("folded_root", manifest.folded("seen"))
            .select("doc_id", "leaf", "subroot", "root",
                    manifest.proof_digest().alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def spelling_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Words that differ by one letter, with spelling errors planted in one of 97 words."""
    return spelling.spelling_variants(_table(spark, folder, "documents"), drop_every=97)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, equal texts together."""
    records = _table(spark, folder, "documents").select(
        "doc_id", shards.text_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("key"))
    return shards.assign_shards(records, F.col("size"), F.col("key")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
