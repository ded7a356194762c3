"""Line deduplication, with lines that differ by a few edits counted as repeats.

A line is removed if an earlier line of the corpus (smaller ``doc_id``, then
line number) is equal, or lies within ``max_edits`` insertions, deletions and
substitutions of characters, or is equal but for one word that was inserted,
deleted or replaced. Only lines of ``min_chars`` characters or more are matched
with edits of characters, and only lines of ``min_words`` words or more with one
of a word; shorter ones must be equal. Lines without a word stay.

Method, a segment-partition edit join. A line is cut into ``max_edits + 1``
segments; a line within that many edits holds at least one of them unchanged,
close to its place. Each line therefore enters its segments into an index keyed
by length and place, and probes the index with the few substrings that can
match a line of its length or up to ``max_edits`` characters shorter. The same is
done with words in place of characters and two segments. Lines that meet are
verified by a bit-parallel edit distance confined to the diagonal band.

Every line also has 64 parity marks for its characters and 64 for its words. An
edit changes two at most; lines whose marks differ in more places are not compared.

Lines under one key are first compared with the key's earliest line only. What
that leaves undecided is then compared with every earlier line of the key.

Defined results: NULL text stays NULL and has no lines; repeated rows are
separate documents; other columns are kept as they are, but for columns named like
the two that are added, which are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewell.llm.kernels import chunks, mix, rolling, span_hash
from tidewell.llm.storage import may_hold, membership_filter, shuffled, stored

MAX_EDITS, MIN_CHARS, MIN_WORDS = 2, 30, 10
WORD_EDITS = 1
_U = np.uint64


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Code points of a batch and its lines with a word: document, number, start and end."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le",
                           "surrogatepass"), dtype=np.uint32)
    before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    edges = before[offsets]
    breaks = np.flatnonzero(points == 10)
    count = 1 + np.diff(np.searchsorted(breaks, edges))
    first = np.concatenate([[0], np.cumsum(count)])
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    opens, closes = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    opens[first[:-1]] = closes[first[1:] - 1] = True
    starts[opens], starts[~opens] = edges[:-1], breaks + 1
    ends[closes], ends[~closes] = edges[1:], breaks
    doc = np.repeat(np.arange(len(count)), count)
    number = np.arange(len(doc)) - first[:-1][doc]
    word = np.concatenate([[0], np.cumsum(~((points == 32) | ((points >= 9) & (points <= 13))))])
    full = word[ends] > word[starts]
    return points, doc[full], number[full], starts[full], ends[full]


def line_words(points: np.ndarray, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in order, each line's first word and the one after its last."""
    solid = ~((points == 32) | ((points >= 9) & (points <= 13)))
    opens, closes = np.ones(len(points), bool), np.ones(len(points), bool)
    opens[1:], closes[:-1] = ~solid[:-1], ~solid[1:]
    opens[starts[starts < len(points)]] = True
    closes[ends[ends > 0] - 1] = True
    begin, end = np.flatnonzero(solid & opens), np.flatnonzero(solid & closes) + 1
    return span_hash(sums, begin, end), np.searchsorted(begin, starts), np.searchsorted(begin, ends)


def segments(length: np.ndarray, number: int, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of one segment of lines with these lengths; the last ones are longer."""
    short, longer = np.divmod(length, max_edits + 1)
    extra = number - (max_edits + 1 - longer)
    return number * short + np.maximum(extra, 0), short + (extra >= 0)


def join_keys(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, max_edits: int,
              min_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """(key, line, whether the line is indexed there) for every segment and probe."""
    length = ends - starts
    for shorter in range(max_edits + 1):
        usable = np.flatnonzero(length - shorter >= min_chars)
        target = length[usable] - shorter
        for number in range(max_edits + 1):
            place, size = segments(target, number, max_edits)
            label = mix((target.astype(np.uint64) << _U(8)) | _U(number))
            left = max_edits - number
            for shift in range(max(-number, shorter - left), min(number, shorter + left) + 1):
                at = starts[usable] + place + shift
                key = mix(span_hash(sums, at, at + size) ^ label)
                yield key, usable, shorter == 0 and shift == 0


def within_edits(a: Sequence[str], b: Sequence[str], limit: int) -> bool:
    """Whether the edit distance of two strings, or lists of words, is at most ``limit``.

    Bit i of ``reach[d]`` says that the first i characters of ``a`` turn into
    what has been read of ``b`` with at most d edits. Only bits within d of the
    diagonal can be set, and the scan stops when none is left.
    """
    low, high = 0, min(len(a), len(b))
    while low < high:  # length of the common prefix
        half = (low + high + 1) // 2
        low, high = (half, high) if a[:half] == b[:half] else (low, half - 1)
    a, b = a[low:], b[low:]
    if abs(len(a) - len(b)) > limit:
        return False
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    reach = [(1 << d + 1) - 1 for d in range(limit + 1)]
    for c in b:
        same, last = places.get(c, 0), 0
        old_last = 0
        for d, old in enumerate(reach):
            now = (old & same) << 1
            if d:
                now |= old_last | old_last << 1 | last << 1
            reach[d], last, old_last = now, now, old
        if not reach[limit]:
            return False
    return bool(reach[limit] >> len(a) & 1)


def is_near(a: str, b: str, max_edits: int, min_chars: int, min_words: int) -> bool:
    """Whether a few edits of characters, or one of a word, turn one line into the other."""
    if min(len(a), len(b)) >= min_chars and within_edits(a, b, max_edits):
        return True
    a, b = (re.findall(r"[^\x20\x09-\x0D]+", line) for line in (a, b))
    return min(len(a), len(b)) >= min_words and within_edits(a, b, WORD_EDITS)


def parity_marks(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64 bits per line; each of its characters or words flips one of them."""
    flips = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.bitwise_xor.accumulate(_U(1) << (mix(symbols.astype(np.uint64)) & _U(63)), out=flips[1:])
    return flips[ends] ^ flips[starts]


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def line_places(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``number``, identity ``line`` and both marks of every line with a word."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, _, data, offsets in chunks(batch.column("text")):
                points, doc, number, starts, ends = split_lines(data, offsets)
                sums = rolling(points)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc + top)),
                     pa.array(number.astype(np.int32)),
                     _signed(span_hash(sums, starts, ends)),
                     _signed(parity_marks(points, starts, ends)),
                     _signed(parity_marks(*line_words(points, sums, starts, ends)))],
                    names=["doc_id", "number", "line", "marks", "word_marks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        places, f"doc_id {kind}, number int, line long, marks long, word_marks long")


def _keys(docs: DataFrame, max_edits: int, min_chars: int, min_words: int) -> DataFrame:
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("text")):
                points, _, _, starts, ends = split_lines(data, offsets)
                sums = rolling(points)
                lines, one = np.unique(span_hash(sums, starts, ends), return_index=True)
                spelled = join_keys(sums, starts[one], ends[one], max_edits, min_chars)
                tokens, first, last = line_words(points, sums, starts, ends)
                worded = ((mix(key), line, indexed) for key, line, indexed in join_keys(
                    rolling(tokens), first[one], last[one], WORD_EDITS, min_words))
                for key, line, indexed in chain(spelled, worded):
                    yield pa.RecordBatch.from_arrays(
                        [_signed(key), _signed(lines[line]), pa.array(np.full(len(key), indexed))],
                        names=["key", "line", "indexed"])

    return docs.select("text").mapInArrow(probe, "key long, line long, indexed boolean")


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``line`` and ``content`` of the wanted lines, each once."""
    bitmap = docs.sparkSession.sparkContext.broadcast(membership_filter(wanted, "line"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("text")):
                points, _, _, starts, ends = split_lines(data, offsets)
                lines, one = np.unique(span_hash(rolling(points), starts, ends), return_index=True)
                kept = may_hold(bitmap.value, lines)
                content = [points[s:e].tobytes().decode("utf-32-le", "surrogatepass")
                           for s, e in zip(starts[one[kept]], ends[one[kept]])]
                yield pa.RecordBatch.from_arrays(
                    [_signed(lines[kept]), pa.array(content, pa.string())],
                    names=["line", "content"])

    found = docs.select("text").mapInArrow(texts, "line long, content string")
    return found.join(wanted, "line", "left_semi").dropDuplicates(["line"])


def _verified(pairs: DataFrame, texts: DataFrame, *limits: int) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [is_near(a, b, *limits) for a, b in zip(
                batch.column("content").to_pylist(), batch.column("other").to_pylist())]
            yield batch.select(["later"]).filter(pa.array(near, pa.bool_()))

    pairs = stored(pairs.distinct(), "line-pairs")
    other = texts.select(F.col("line").alias("earlier"), F.col("content").alias("other"))
    return (pairs.join(texts.withColumnRenamed("line", "later"), "later").join(other, "earlier")
            .select("later", "content", "other").mapInArrow(compare, "later long").distinct())


def _may_be_near(other: str, max_edits: int) -> Column:
    return F.expr(f"bit_count(marks ^ {other}.marks) <= {2 * max_edits} or "
                  f"bit_count(word_marks ^ {other}.word_marks) <= {2 * WORD_EDITS}")


def near_repeats(docs: DataFrame, firsts: DataFrame, max_edits: int = MAX_EDITS,
                 min_chars: int = MIN_CHARS, min_words: int = MIN_WORDS) -> DataFrame | None:
    """``line`` of every distinct line with a similar, unequal line that starts earlier.

    ``firsts`` has each line's marks and its first place as ``first``, a struct that sorts.
    """
    limits = max_edits, min_chars, min_words
    group = Window.partitionBy("key")
    shared = stored(_keys(docs, *limits)
                    .withColumn("least", F.min("line").over(group))
                    .withColumn("most", F.max("line").over(group))
                    .where("least != most").groupBy("key", "line")
                    .agg(F.max("indexed").alias("indexed")), "shared-segments")
    if shared.isEmpty():
        return None
    placed = stored(shared.join(firsts, "line"), "placed-segments")
    texts = stored(_line_texts(docs, placed.select("line").distinct()), "line-texts")

    # First each key's earliest indexed line against the rest, which settles most repeats.
    lead = stored(placed.where("indexed").groupBy("key").agg(
        F.min(F.struct("first", "line", "marks", "word_marks")).alias("lead")), "leads")
    met = placed.join(lead, "key").where("line != lead.line")
    alike = met.where(_may_be_near("lead", max_edits))
    ahead = F.col("lead.first") < F.col("first")
    settled = _verified(alike.select(
        F.when(ahead, F.col("line")).otherwise(F.col("lead.line")).alias("later"),
        F.when(ahead, F.col("lead.line")).otherwise(F.col("line")).alias("earlier")),
        texts, *limits)
    settled = stored(settled.withColumnRenamed("later", "line"), "settled-lines")

    rest = stored(met.select("key", "line", "first", "marks", "word_marks", "indexed"),
                  "other-segments")
    undecided = stored(rest.join(settled, "line", "left_anti"), "undecided")
    earlier = rest.select("key", F.struct("line", "first", "marks", "word_marks",
                                          "indexed").alias("earlier"))
    pairs = undecided.join(earlier, "key").where(
        "earlier.first < first and line != earlier.line and (indexed or earlier.indexed)").where(
        _may_be_near("earlier", max_edits)).select(
        F.col("line").alias("later"), F.col("earlier.line").alias("earlier"))
    more = _verified(pairs, texts, *limits).withColumnRenamed("later", "line")
    return stored(settled.unionByName(more), "near-lines").distinct()


def repeated_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """Per document with repeats: the numbers of lines to remove, ``equal`` and ``near``."""
    places = stored(line_places(docs), "line-places")
    firsts = stored(places.groupBy("line").agg(
        F.min(F.struct("doc_id", "number")).alias("first"), F.max("marks").alias("marks"),
        F.max("word_marks").alias("word_marks"), F.count(F.lit(1)).alias("n")), "first-lines")
    near = near_repeats(docs, firsts.drop("n"), **limits)
    firsts = firsts.withColumn("near", F.lit(False)) if near is None else firsts.join(
        near.withColumn("near", F.lit(True)), "line", "left")
    # Lines that occur once and resemble nothing need no look at their places.
    doubtful = stored(firsts.where("n > 1 or near").select("line", "first", "near"), "doubtful")
    first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("number") == F.col("first.number"))
    out = places.join(doubtful, "line").where(~first | F.col("near"))
    return out.groupBy("doc_id").agg(
        F.collect_list(F.when(~first, F.col("number"))).alias("equal"),
        F.collect_list(F.when(first, F.col("number"))).alias("near"))


def deduplicate_lines(docs: DataFrame, **limits: int) -> DataFrame:
    """Every document with repeated lines cut out of ``text``, plus what was removed.

    Adds ``lines_equal`` and ``lines_near``: the numbers of removed lines. ``limits`` are
    ``max_edits``, ``min_chars`` and ``min_words``.
    """
    docs = docs.drop("lines_equal", "lines_near")
    repeats = stored(repeated_lines(docs, **limits), "repeated-lines").select(
        F.col("doc_id").alias("_doc"), F.col("equal").alias("lines_equal"),
        F.col("near").alias("lines_near"))
    removed = F.concat("lines_equal", "lines_near")
    kept = F.filter(F.split("text", "\n", -1), lambda x, i: ~F.array_contains(F.col("_cut"), i))
    none = F.array().cast("array<int>")
    return (docs.join(shuffled(repeats), docs["doc_id"] == repeats["_doc"], "left")
            .withColumn("_cut", removed)
            .withColumn("text", F.when(F.col("_cut").isNull(), F.col("text"))
                        .otherwise(F.array_join(kept, "\n")))
            .select(*docs.columns, F.coalesce("lines_equal", none).alias("lines_equal"),
                    F.coalesce("lines_near", none).alias("lines_near")))
