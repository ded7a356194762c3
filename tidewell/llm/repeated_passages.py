"""Exact repeated passages: cut every byte inside a long string that occurs elsewhere.

Texts are UTF-8 bytes. A byte is removed if some string of ``length`` bytes
that covers it also starts anywhere else, in the same document or another one.
All occurrences go, and all are judged on the input as it is.

Method, a sparse suffix array. Anchors are half-length grams chosen by their
content (the least hash in a sliding window), so that every string of
``length`` bytes has an anchor, at the same place in each of its copies. An
anchor that occurs once is dropped. If an anchor's whole surroundings occur
twice they are repeated at once. What is left are edges of passages: there the
strings around an anchor are sorted the deep-shallow way. A multikey sort of
eight bytes at a time runs to a shallow depth; groups that still tie have long
common prefixes and are ordered by a blind trie, which jumps to the first place
where members differ and compares nothing in between.

Anchors with more than ``HOT_GROUP`` different surroundings are not gathered:
their strings are hashed and counted by a grouped, partially merged sum.

Defined results: NULL text counts as empty and keeps nothing; texts shorter
than ``length`` bytes stay whole; repeated rows are copies like any others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.kernels import chunks, mix, rolling, span_hash
from tidewell.llm.storage import shuffled, stored

LENGTH = 200
SHALLOW_WORDS = 2
HOT_GROUP = 20_000
CHUNK = 2_000_000
_U = np.uint64


def sliding(op: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``op`` over every window of ``width`` values, in time independent of the width."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    rows = -(-len(values) // width)
    padded = np.full(rows * width, values[-1], dtype=values.dtype)
    padded[:len(values)] = values
    grid = padded.reshape(rows, width)
    ahead = op.accumulate(grid, axis=1).ravel()
    back = op.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return op(back[:count], ahead[width - 1:width - 1 + count])


def anchors(sums: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Start of every anchor gram; each window of ``length`` bytes of a text has one."""
    gram, total = length // 2, int(offsets[-1])
    if total < length:
        return np.empty(0, dtype=np.int64)
    at = np.arange(total - gram + 1)
    hashes = span_hash(sums, at, at + gram)
    width = length - gram + 1
    least = sliding(np.minimum, hashes, width)
    crossing = np.zeros(total + 1, dtype=np.int32)  # windows that would leave their document
    ends = offsets[1:]
    np.add.at(crossing, np.maximum(ends - length + 1, offsets[:-1]), 1)
    np.add.at(crossing, ends, -1)
    least[np.cumsum(crossing)[:len(least)] > 0] = 0
    edge = np.zeros(width - 1, dtype=np.uint64)
    return np.flatnonzero(sliding(np.maximum, np.concatenate([edge, least, edge]), width)
                          == hashes)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``gram``, its surroundings ``around``, and ``at``, ``before``, ``after`` in the document."""
    gram = length // 2
    room = length - gram

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, _, data, offsets in chunks(batch.column("text"), CHUNK):
                sums = rolling(data)
                at = anchors(sums, offsets, length)
                doc = np.searchsorted(offsets, at, side="right") - 1
                start = np.maximum(at - room, offsets[doc])
                end = np.minimum(at + gram + room, offsets[doc + 1])
                around = mix(span_hash(sums, start, end) ^ (at - start).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [_signed(span_hash(sums, at, at + gram)), _signed(around),
                     batch.column("doc_id").take(pa.array(doc + top)),
                     pa.array((at - offsets[doc]).astype(np.int32)),
                     pa.array((at - start).astype(np.int16)),
                     pa.array((end - at - gram).astype(np.int16))],
                    names=["gram", "around", "doc_id", "at", "before", "after"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"gram long, around long, doc_id {kind}, at int, before short, after short")


def _split(group: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by (group, word): rows that tie with another row, and their new groups."""
    order = np.lexsort((word, group))
    g, w = group[order], word[order]
    new = np.ones(len(order) + 1, dtype=bool)
    new[1:-1] = (g[1:] != g[:-1]) | (w[1:] != w[:-1])
    tied = ~(new[:-1] & new[1:])
    return order[tied], np.cumsum(new[:-1])[tied]


def tied_strings(group: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Rows whose string (a row of big-endian ``words``) equals another one of their group."""
    rows = np.arange(len(group))
    for depth in range(min(SHALLOW_WORDS, words.shape[1])):  # shallow: multikey sort
        kept, group = _split(group, words[rows, depth])
        rows = rows[kept]
    equal = [rows[:0]]
    while len(rows):  # deep: one level of every group's blind trie at a time
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(np.append(first, len(rows)))
        differs = words[rows] != words[np.repeat(rows[first], size)]
        depth = np.where(differs.any(axis=1), differs.argmax(axis=1), words.shape[1])
        branch = np.repeat(np.minimum.reduceat(depth, first), size)
        same = branch == words.shape[1]
        equal.append(rows[same])
        rows, group, branch = rows[~same], group[~same], branch[~same]
        kept, group = _split(group, words[rows, branch])
        rows = rows[kept]
    return np.concatenate(equal)


def _string_at(outside: np.ndarray, start: int, room: int) -> np.ndarray:
    """Bytes outside the gram of the strings that begin ``start`` bytes before it, as words."""
    padded = np.zeros((len(outside), -(-room // 8) * 8), dtype=np.uint8)
    padded[:, :room] = outside[:, room - start:2 * room - start]
    return padded.view(">u8").astype(np.uint64)


def _surroundings(batch: pa.RecordBatch, room: int) -> tuple[np.ndarray, ...]:
    """Matrix of the bytes before and after each gram, and how many of each are there."""
    before = np.asarray(batch.column("before")).astype(np.int64)
    after = np.asarray(batch.column("after")).astype(np.int64)
    outside = np.zeros((batch.num_rows, 2 * room), dtype=np.uint8)
    for i, (b, content) in enumerate(zip(before, batch.column("outside").to_pylist())):
        outside[i, room - b:room - b + len(content)] = np.frombuffer(content, np.uint8)
    return outside, before, after


def repeated_edges(batch: pa.RecordBatch, room: int) -> pa.RecordBatch:
    """Covered (start, end) of each anchor of whole groups that has a repeated string."""
    outside, before, after = _surroundings(batch, room)
    group = np.asarray(batch.column("gram"))
    low, high = np.full(len(group), room + 1), np.full(len(group), -1)
    for start in range(room + 1):
        usable = np.flatnonzero((before >= start) & (after >= room - start))
        if len(usable) > 1:
            hit = usable[tied_strings(group[usable], _string_at(outside[usable], start, room))]
            low[hit], high[hit] = np.minimum(low[hit], start), start
    found = np.flatnonzero(high >= 0)
    at = np.asarray(batch.column("at"))[found]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(found)), pa.array((at - high[found]).astype(np.int32)),
         pa.array((at - low[found]).astype(np.int32))], names=["doc_id", "start", "last"])


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 20_000,
                  ) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``gram`` so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            grams = np.asarray(table["gram"])
            cut = int(np.searchsorted(grams != grams[-1], False)) if grams[0] == grams[-1] \
                else int(np.flatnonzero(grams != grams[-1])[-1]) + 1
            if cut:
                yield from table.slice(0, cut).combine_chunks().to_batches()
            held = table.slice(cut).to_batches()
    if held and sum(b.num_rows for b in held):
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _hot_edges(hot: DataFrame, room: int, kind: str) -> DataFrame:
    """The same result for groups of any size: count each string's hash across all tasks."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 10_000):
                batch = whole.slice(at, 10_000)
                outside, before, after = _surroundings(batch, room)
                gram = np.asarray(batch.column("gram")).astype(np.int64).view(np.uint64)
                for start in range(room + 1):
                    usable = np.flatnonzero((before >= start) & (after >= room - start))
                    key = mix(gram[usable] ^ _U(start))
                    for column in _string_at(outside[usable], start, room).T:
                        key = mix(key ^ column)
                    yield pa.RecordBatch.from_arrays(
                        [_signed(key), batch.column("doc_id").take(pa.array(usable)),
                         pa.array((np.asarray(batch.column("at"))[usable] - start)
                                  .astype(np.int32))], names=["string", "doc_id", "start"])

    rows = stored(hot.mapInArrow(strings, f"string long, doc_id {kind}, start int"), "hot-strings")
    twice = stored(rows.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                   .select("string"), "hot-repeats")
    return rows.join(twice, "string").select("doc_id", "start", F.col("start").alias("last"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, hot_group: int = HOT_GROUP,
                   ) -> DataFrame:
    """``doc_id`` and the merged byte ``spans`` (start, end) to remove, where there are any."""
    room, kind = length - length // 2, docs.schema["doc_id"].dataType.simpleString()
    group = Window.partitionBy("gram")
    repeated = stored(_anchor_rows(docs, length)
                      .withColumn("least", F.min("around").over(group))
                      .withColumn("most", F.max("around").over(group))
                      .withColumn("n", F.count(F.lit(1)).over(group)).where("n > 1")
                      .withColumn("edges", F.expr("least != most"))
                      .drop("least", "most", "n"), "anchors")
    classes = stored(repeated.where("edges").groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "at")).alias("one")), "classes")
    solid = repeated.join(classes.where("n > 1").select("gram", "around"), ["gram", "around"],
                          "left_semi").unionByName(repeated.where("not edges"))
    covered = solid.select("doc_id", (F.col("at") - F.col("before")).alias("start"),
                           (F.col("at") + length // 2 + F.col("after") - length).alias("last"))

    # One anchor of each class meets the others of its gram; its bytes come from the text.
    single = stored(classes.groupBy("gram").agg(F.count(F.lit(1)).alias("members")), "members")
    wanted = (repeated.where("edges").join(
        classes.select("gram", "around", "one"), ["gram", "around"])
        .where("doc_id = one.doc_id and at = one.at").join(single, "gram")
        .groupBy("doc_id").agg(F.collect_list(F.struct(
            "gram", "at", "before", "after", "members")).alias("edges")))
    raw = F.col("text").cast("binary")
    edges = (docs.select("doc_id", "text").join(shuffled(wanted), "doc_id")
             .select("doc_id", raw.alias("raw"), F.explode_outer("edges").alias("e"))
             .select("doc_id", "e.*", F.concat(
                 F.substring("raw", F.col("e.at") - F.col("e.before") + 1, F.col("e.before")),
                 F.substring("raw", F.col("e.at") + length // 2 + 1, F.col("e.after")))
                 .alias("outside")))
    edges = stored(edges, "edges")

    def sort_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            yield repeated_edges(batch, room)

    usual = edges.where(F.col("members") <= hot_group)
    found = covered.unionByName(
        usual.repartition("gram").sortWithinPartitions("gram")
        .mapInArrow(sort_strings, f"doc_id {kind}, start int, last int"))
    hot = edges.where(F.col("members") > hot_group)
    if not hot.isEmpty():
        found = found.unionByName(_hot_edges(hot, room, kind))
    # Strings that start from ``start`` to ``last`` are repeated.
    return found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct(
        "start", (F.col("last") + length).alias("end")))).alias("spans")).withColumn(
        "spans", F.expr("""
            aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (done, s) ->
              if(size(done) > 0 and s.start <= element_at(done, -1).end,
                 concat(slice(done, 1, size(done) - 1), array(named_struct(
                   'start', element_at(done, -1).start,
                   'end', greatest(s.end, element_at(done, -1).end)))),
                 concat(done, array(named_struct('start', s.start, 'end', s.end)))))"""))


def cut_repeats(docs: DataFrame, length: int = LENGTH, hot_group: int = HOT_GROUP) -> DataFrame:
    """One row per document: its size, the removed ``spans`` and the bytes ``kept``."""
    spans = stored(repeated_spans(docs, length, hot_group), "repeated-spans").select(
        F.col("doc_id").alias("_doc"), "spans")
    joined = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("raw")).join(
        shuffled(spans), F.col("doc_id") == F.col("_doc"), "left")
    kept = F.expr("""
        aggregate(spans, named_struct('at', 0, 'out', X''), (a, s) -> named_struct(
          'at', s.end, 'out', concat(a.out, substring(raw, a.at + 1, s.start - a.at))),
          a -> concat(a.out, substring(raw, a.at + 1)))""")
    return joined.select(
        "doc_id", F.octet_length("raw").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        F.when(F.size("spans") > 0, kept).otherwise(F.col("raw")).alias("kept"))
