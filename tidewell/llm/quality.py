"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy (a versioned set of enforced rules) is
a bit mask applied later, and an ablation is a grouped bit operation over the
ledger instead of another pass over the texts.

Words are runs of characters other than space and \\t-\\r. NULL text counts as
empty and fails ``too_few_words``; repeated rows each get a row; other columns
of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm import toxicity
from tidewell.llm.storage import shuffled, stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """A named test over the measurements; true means that the document fails."""

    name: str
    fails: str


# The position of a rule is its bit. Add new rules at the end.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule("abusive", "toxicity > n_words"),
)
BASE = ("too_few_words", "repeated_windows")
# Policies by version: the rules each one enforces.
POLICIES = {"2024-base": BASE, "2025-full": tuple(r.name for r in RULES)}
CURRENT_POLICY = "2025-full"


def mask(names) -> int:
    """Bits of the named rules."""
    position = {r.name: i for i, r in enumerate(RULES)}
    return sum(1 << position[n] for n in set(names))


def _repeat_words(windows: Column) -> Column:
    """Words inside 3-word windows found at least twice; ``windows`` is sorted by hash."""
    repeated = F.filter(windows, lambda w, i: (w["h"] == F.get(windows, i + 1)["h"])
                        | (w["h"] == F.get(windows, i - 1)["h"]))
    return F.array_sort(F.transform(repeated, lambda w: w["at"]))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_abuse", "toxicity")


def measure(docs: DataFrame, toxic_terms: Mapping[str, float] = toxicity.BUILT_IN) -> DataFrame:
    """Measurements of every document's whole text."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.expr(r"trim(BOTH ' \t\n\u000B\u000C\r' FROM coalesce(text, ''))")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    first = toxicity.weigh(docs.select("doc_id", "text"), toxic_terms).select(
        "doc_id", "n_abuse", "toxicity",
        F.split(trimmed, SPACES, -1).alias("words"), lines.alias("lines"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"))
    # Hashes alone tell whether any window repeats; only then are positions needed.
    hashes = F.transform(F.expr("slice(words, 1, greatest(size(words) - 2, 0))"),
                         lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    second = first.select(
        "doc_id", "n_symbols", "n_abuse", "toxicity",
        F.when(F.get("words", F.lit(0)) == "", 0).otherwise(F.size("words"))
        .cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        hashes.alias("hashes"))
    third = second.withColumn("windows", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    fourth = third.withColumn("repeats", _repeat_words(F.col("windows")))
    covered = F.expr("""aggregate(transform(repeats, (p, i) ->
        least(3, coalesce(get(repeats, i + 1) - p, 3))), 0L, (n, x) -> n + x)""")
    return (fourth.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .select("doc_id", *MEASURES))


def ledger(docs: DataFrame, toxic_terms: Mapping[str, float] = toxicity.BUILT_IN) -> DataFrame:
    """The ledger to store: measurements plus ``failed_rules`` (bit i is set if rule i fails)."""
    bits = None
    for i, rule in enumerate(RULES):
        bit = F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
        bits = bit if bits is None else bits.bitwiseOR(bit)
    return measure(docs, toxic_terms).withColumn("failed_rules", bits)


def apply_policy(entries: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``: true if the document fails none of the policy's rules."""
    enforced = F.lit(mask(POLICIES[policy])).cast("long")
    return entries.withColumn("kept", F.col("failed_rules").bitwiseAND(enforced) == 0)


def ablation(entries: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of a policy: documents it fails, and those that it alone rejects."""
    enforced = mask(POLICIES[policy])
    patterns = (entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(enforced).cast("long"))
                                .alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))  # at most 2 ** len(RULES) rows
    rules = F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                      for i, r in enumerate(RULES) if r.name in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (patterns.select("bits", "n", F.inline(rules)).groupBy("rule")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n"))), F.lit(0))
                 .alias("n_only_this")))


def report(docs: DataFrame, policy: str = CURRENT_POLICY,
           toxic_terms: Mapping[str, float] = toxicity.BUILT_IN) -> DataFrame:
    """The ledger with the verdict of the base rules and of ``policy``."""
    base = F.col("failed_rules").bitwiseAND(F.lit(mask(BASE)).cast("long")) != 0
    out = apply_policy(ledger(docs, toxic_terms), policy).withColumn("base_failed", base)
    return (out.withColumn("kept", F.col("kept") & ~F.col("base_failed"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "n_lines", "n_abuse",
                    "toxicity", "failed_rules"))


def keep_good(docs: DataFrame, policy: str = CURRENT_POLICY,
              toxic_terms: Mapping[str, float] = toxicity.BUILT_IN) -> DataFrame:
    """The documents that pass ``policy``, with their columns as they are."""
    entries = stored(ledger(docs, toxic_terms), "quality-ledger")
    kept = apply_policy(entries, policy).where("kept").select("doc_id")
    return docs.join(shuffled(kept), "doc_id", "left_semi").select(*docs.columns)
