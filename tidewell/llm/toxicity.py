"""Weights of toxic terms, learned from labelled documents of any language.

A term is the first ``STEM`` characters of a word, which inflected forms and
compounds share. Terms that occur in clearly more toxic than other documents of
a sample get their log odds as weight. The sample takes documents by the hash of
their id, about ``SAMPLE`` of each class at most, and equal texts once; a third
of it is kept out of training and calibrates the weights, so that a text counts
as toxic if they add up to more than its number of words. One term in a long
text is therefore no verdict.

Insults that the sample does not hold keep a fixed weight. Without labels of
both classes they are the only terms.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.storage import stored

STEM = 6
SAMPLE = 6000
MAX_TERMS = 2000
LEAST_DOCS = 3     # toxic documents that must hold a term
LEAST_SIGNAL = 5   # standard deviations above what chance gives
INSULTS = ("asshole", "bastard", "bitch", "clown", "disgusting", "dumbass", "idiot", "idiots",
           "imbecile", "jerk", "loser", "losers", "moron", "morons", "pathetic", "scum", "stupid",
           "trash", "vermin", "worthless")
# Toxic above one insult in a hundred words.
BUILT_IN = {word[:STEM]: 100.0 for word in INSULTS}


def _terms(text: Column) -> Column:
    words = F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", -1)
    return F.transform(words, lambda w: F.substring(w, 1, STEM))


def weigh(texts: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add ``n_abuse``, the number of toxic terms in ``text``, and ``toxicity``, their weight."""
    # Terms consist of letters, marks and digits, so they need no escapes.
    keys = "array(" + ", ".join(f"xxhash64('{t}')" for t in weights) + ")"
    values = "array(" + ", ".join(f"{w!r}D" for w in weights.values()) + ")"
    hashed = texts.withColumn("_terms", F.transform(
        _terms(F.coalesce("text", F.lit(""))), lambda t: F.xxhash64(t)))
    # Most texts hold no toxic term; only the others are gone through word by word.
    some = hashed.withColumn("_some", F.array_intersect("_terms", F.expr(keys)))
    found = some.withColumn("_found", F.when(F.size("_some") > 0, F.filter(
        "_terms", lambda t: F.array_contains("_some", t))).otherwise(F.col("_some")))
    return (found.withColumn("n_abuse", F.size("_found").cast("long"))
            .withColumn("toxicity", F.expr(f"""aggregate(_found, 0D, (sum, t) ->
                sum + element_at(map_from_arrays({keys}, {values}), t))"""))
            .drop("_terms", "_some", "_found"))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``toxic`` (0 or 1) and ``held_out`` of the sampled documents."""
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    share = F.lit(0.0)
    for row in known.groupBy("toxic").count().collect():
        share = F.when(F.col("toxic") == row["toxic"], SAMPLE / row["count"]).otherwise(share)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic"))
            .withColumn("held_out", F.pmod(F.xxhash64("text"), F.lit(3)) == 0))


def _log_odds(sample: DataFrame) -> dict[str, float]:
    """Weight of every term that marks toxic documents, and of no more than ``MAX_TERMS``."""
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)
    if not toxic or not other:
        return {}
    share = F.col("n") / (toxic + other)
    spread = F.sqrt(share * (1 - share) * toxic * other / (toxic + other))
    terms = (sample.select("toxic", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
             .where("term != ''").groupBy("term")
             .agg(F.sum("toxic").alias("n_toxic"), F.count(F.lit(1)).alias("n"))
             .withColumn("signal", (F.col("n_toxic") - share * toxic) / (spread + 1e-9))
             .where((F.col("n_toxic") >= LEAST_DOCS) & (F.col("signal") > LEAST_SIGNAL))
             .orderBy(F.desc("signal"), "term").limit(MAX_TERMS).collect())
    return {r["term"]: math.log((r["n_toxic"] + 0.5) / (toxic + 1) * (other + 1)
                                / (r["n"] - r["n_toxic"] + 0.5)) for r in terms}


def _threshold(held_out: DataFrame, weights: Mapping[str, float]) -> float | None:
    """Weight per word above which the verdicts agree best with the labels (F1)."""
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    curve = (weigh(held_out, weights)
             .groupBy(F.floor(1000 * F.col("toxicity") / F.greatest(n_words, F.lit(1))).alias("score"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("right"))
             .orderBy(F.desc("score")).collect())  # log odds are small: some 10,000 rows at most
    toxic = sum(row["right"] for row in curve)
    best, threshold, seen, right = 0.0, None, 0, 0
    for row in curve:
        seen, right = seen + row["n"], right + row["right"]
        if row["score"] > 0 and 2 * right / (seen + toxic) > best:
            best, threshold = 2 * right / (seen + toxic), row["score"] / 1000
    return threshold


def learn(docs: DataFrame, labels: DataFrame) -> dict[str, float]:
    """Toxic terms and their weights from ``labels`` (``doc_id``, ``toxic`` 1 or 0)."""
    sample = stored(_sample(docs, labels), "toxicity-sample")
    learned = _log_odds(sample.where("not held_out"))
    threshold = _threshold(sample.where("held_out"), learned) if learned else None
    if threshold is None:
        return BUILT_IN
    # What the sample holds often enough is judged by the sample alone.
    seen = {r["term"] for r in sample.select(F.explode(F.array_intersect(
        _terms(F.col("text")), F.array(*[F.lit(t) for t in BUILT_IN]))).alias("term"))
        .groupBy("term").count().where(F.col("count") >= LEAST_DOCS).collect()}
    return {t: w for t, w in BUILT_IN.items() if t not in seen} | {
        t: w / threshold for t, w in learned.items()}
