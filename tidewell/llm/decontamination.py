"""Benchmark decontamination: find passages of test items inside training documents.

Words are lower-cased (A-Z) runs of ASCII letters, digits and non-ASCII
characters. A test item is a set of windows of ``window`` consecutive words; an
item with fewer words, but not none, is one window. Every document word inside
an occurrence of a window is hit.

Method: a hash set of short normalised n-grams taken from the windows is sent
to every task. A document is cut into back-to-back blocks of the same length.
Any occurrence of a window contains at least one whole block, so one hash per
block, not one per word, finds every candidate; candidates are then compared
word by word. The set is broadcast only while it has at most
``max_broadcast_rows`` rows; beyond that the same join is shuffled.

Defined results: NULL or wordless text has no words and no hits; an item with
NULL or wordless text has no windows; repeated items are reported by their
distinct ids; other columns of either table are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.storage import shuffled

GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW = 10
SEED = 5
MAX_BROADCAST_ROWS = 1_000_000


def _pieces(text: Column) -> Column:
    """Words of a text; a gap at either edge leaves an empty string there."""
    return F.split(F.coalesce(text, F.lit("")), GAP, -1)


def _word_count(pieces: Column) -> Column:
    edge = (F.get(pieces, F.lit(0)) == "").cast("long")
    last = (F.element_at(pieces, -1) == "").cast("long")
    return F.greatest(F.size(pieces).cast("long") - edge - last, F.lit(0).cast("long"))


def _seed_hash(words: Column, start: Column, length: int) -> Column:
    """Hash of ``length`` words. Full lower-casing only widens the candidates."""
    return F.xxhash64(F.lit(length), *[F.lower(F.get(words, start + i)) for i in range(length)])


def _seed_hashes(words: Column, starts: Column, length: int) -> Column:
    return F.transform(starts, lambda at: _seed_hash(words, at, length))


def _blocks(words: Column, length: int) -> Column:
    """(position, seed) of the document's back-to-back blocks of ``length`` words."""
    block = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(words) / length).cast("int") - 1),
        lambda k: F.struct((k * length).cast("int").alias("at"),
                           _seed_hash(words, k * length, length).alias("seed")))
    return F.when(F.size(words) >= length, block).otherwise(
        F.array().cast("array<struct<at:int,seed:bigint>>"))


def seed_length(window_words: Column) -> Column:
    """Longest block that any occurrence of the window is sure to contain whole."""
    return F.least(F.lit(SEED), F.floor((window_words + 1) / 2)).cast("int")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: ``passage``, ``length`` and the ``items`` that hold it."""
    words = F.filter(F.split(F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER), GAP, -1),
                     lambda w: w != "")
    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("words"))
             .where(F.size("words") > 0))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    return (items.select("item", "words", F.explode(starts).alias("start"))
            .select("item", F.slice("words", F.col("start") + 1, window).alias("words"))
            .groupBy(F.array_join("words", " ").alias("passage"),
                     F.size("words").alias("length"))
            .agg(F.sort_array(F.collect_set("item")).alias("items")))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
              max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One row per contaminated document: ``doc_id``, merged ``spans`` of word positions
    (end exclusive, counted over the pieces between gaps), ``n_hit`` and ``items``."""
    windows = (benchmark_windows(benchmark, window)
               .withColumn("seed_words", seed_length(F.col("length"))))
    lengths = [r[0] for r in windows.select("seed_words").distinct().collect()]  # at most SEED
    parts = F.split("passage", " ")
    seeds = None
    for n in lengths or [SEED]:
        part = (windows.where(F.col("seed_words") == n)
                .select("passage", "length", "items", F.posexplode(_seed_hashes(
                    parts, F.sequence(F.lit(0), F.col("length") - n), n))
                    .alias("offset", "seed")))
        seeds = part if seeds is None else seeds.unionByName(part)
    if seeds.count() <= max_broadcast_rows:
        seeds = F.broadcast(seeds)

    words = docs.select("doc_id", _pieces(F.col("text")).alias("words"))
    # A gap at the start shifts the blocks by one piece, which no occurrence minds.
    blocks = [_blocks(F.col("words"), n) for n in lengths or [SEED]]
    found = (words.withColumn("block", F.concat(*blocks) if len(blocks) > 1 else blocks[0])
             # The outer form keeps Catalyst from testing the blocks' size ahead of the scan,
             # which would build every block twice.
             .select("doc_id", "words", F.inline_outer("block"))
             .join(seeds, "seed")
             .withColumn("start", F.col("at") - F.col("offset"))
             .where("start >= 0")
             .where(F.translate(F.array_join(F.slice("words", F.col("start") + 1,
                                                     F.col("length")), " "), UPPER, LOWER)
                    == F.col("passage")))
    return (found.groupBy("doc_id")
            .agg(F.array_sort(F.collect_set(F.struct(
                     "start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .withColumn("spans", F.expr("""
                aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
                  if(size(done) > 0 and s.start <= element_at(done, -1).end,
                     concat(slice(done, 1, size(done) - 1), array(named_struct(
                       'start', element_at(done, -1).start,
                       'end', greatest(s.end, element_at(done, -1).end)))),
                     concat(done, array(named_struct('start', s.start, 'end', s.end)))))"""))
            .withColumn("n_hit", F.expr(
                "aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")))


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document: word count, hit words, and the items found in it."""
    counts = docs.select("doc_id", _word_count(_pieces(F.col("text"))).alias("n_words"))
    hits = find_hits(docs, benchmark, **options)
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (counts.join(hits, "doc_id", "left")
            .select("doc_id", "n_words",
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                    F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents",
                  **options) -> DataFrame:
    """Documents without benchmark passages, with their columns as they are.

    ``remove="documents"`` drops contaminated documents; ``"spans"`` cuts the
    hit words and the gap after each of them out of ``text``.
    """
    hits = find_hits(docs, benchmark, **options)
    if remove == "documents":
        return docs.join(shuffled(hits.select("doc_id")), "doc_id", "left_anti").select(*docs.columns)
    if remove != "spans":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    cut = hits.select(F.col("doc_id").alias("_hit_doc"), F.col("spans").alias("_spans"))
    kept = F.transform(
        F.split("text", GAP, -1),
        lambda w, i: F.when(F.exists("_spans", lambda s: (i >= s["start"]) & (i < s["end"])), "")
        .otherwise(F.concat(w, F.coalesce(F.get(F.col("_gaps"), i), F.lit("")))))
    return (docs.join(cut, docs["doc_id"] == cut["_hit_doc"], "left")
            .withColumn("_gaps", F.when(F.col("_spans").isNotNull(),
                                        F.regexp_extract_all("text", F.lit(GAP), F.lit(0))))
            .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text"))
                        .otherwise(F.array_join(kept, "")))
            .select(*docs.columns))
