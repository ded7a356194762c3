"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document's set holds its distinct runs of ``size`` words (A-Z lower-cased,
words split at whitespace). Two documents link if their sets have a Jaccard
similarity of at least ``percent`` percent; groups are what links reach.

Method, a parity-sketch join. Documents fall into size bands so narrow that a
linked pair shares a band or lies in two adjoining ones. For a band, the
greatest symmetric difference d of a linked pair is known. Shingles are XOR-hashed
into a sketch of somewhat more than d blocks. A shingle that only one of two sets
has changes one block, so a linked pair agrees on all blocks but d. Each document
emits its d + 1 fullest blocks, which is enough for such a pair to meet in one,
and leaves out near-empty blocks that unlike documents share by chance. Documents
that meet are compared exactly, on their texts.

Before that, pairs are dropped by a parity sketch of 512 bits of the whole set. A
shingle flips one bit, so the Hamming distance is at most the symmetric difference.

Large groups cost no comparison of all pairs. Equal sets are one node. In each
block's group all nodes are first compared with the node that agrees with most
others; only nodes that stay in different components are compared further.

Defined results: NULL, empty or wordless text has no shingles, links with
nothing and is its own component; a text with fewer than ``size`` words is one
shingle; other columns are ignored. Sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.components import components
from tidewell.llm.kernels import chunks, lower_ascii, mix, rolling, shingles, span_hash, words
from tidewell.llm.storage import may_hold, membership_filter, stored

SIZE, PERCENT = 5, 80
PIVOTS = 2
SKETCH = tuple(f"bits_{i}" for i in range(8))  # 512 parity bits of the whole set
_U = np.uint64


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int,
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each document and where each set begins."""
    low = lower_ascii(data)
    starts, ends, first = words(low, offsets)
    hashes, begin = shingles(span_hash(rolling(low), starts, ends), first, size)
    doc = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    hashes, doc = hashes[new], doc[new]
    return hashes, np.searchsorted(doc, np.arange(len(begin)))


def set_ids(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One 64-bit identity per set; 0 for empty sets."""
    sums = np.concatenate([[_U(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    sizes = np.diff(begin).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[begin[1:]] - sums[begin[:-1]] + sizes), _U(0))


def parity_sketch(hashes: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row of ``SKETCH`` words per set; every shingle flips one bit."""
    width = 64 * len(SKETCH)
    doc = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    flips = np.bincount(doc * width + (mix(hashes ^ _U(0xA5A5)) % _U(width)).astype(np.int64),
                        minlength=(len(begin) - 1) * width)
    odd = (flips & 1).astype(np.uint8).reshape(len(begin) - 1, width)
    return np.packbits(odd, axis=1).view(np.int64)


def band_limits(percent: int, largest: int) -> np.ndarray:
    """First set size of each band; sizes of a linked pair differ by one band at most."""
    limits = [1]
    while limits[-1] <= largest:
        limits.append(limits[-1] * 100 // percent + 1)
    return np.array(limits)


def sketch_keys(hashes: np.ndarray, begin: np.ndarray, ids: np.ndarray, percent: int,
                ) -> tuple[np.ndarray, np.ndarray]:
    """(block key, set id) of every block of every set, in its own band and the next."""
    sizes = np.diff(begin)
    if not len(hashes):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    limits = band_limits(percent, int(sizes.max()) * 100 // percent + 2)
    band = np.searchsorted(limits, sizes, side="right") - 1
    keys, owners = [], []
    for ahead in (0, 1):
        target = band + ahead
        largest = limits[np.minimum(target + 1, len(limits) - 1)] - 1
        # |A xor B| <= (1 - t) / (1 + t) * (|A| + |B|), and neither set exceeds the band.
        needed = np.where(sizes > 0, (100 - percent) * 2 * largest // (100 + percent) + 1, 0)
        blocks = needed + needed // 4
        first = np.concatenate([[0], np.cumsum(blocks)])
        each = np.repeat(np.arange(len(sizes)), sizes)
        spread = mix(hashes ^ (target[each].astype(np.uint64) << _U(32)))
        block = first[:-1][each] + ((spread >> _U(32)) * blocks[each].astype(np.uint64)
                                    >> _U(32)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        filled = np.bincount(block, minlength=first[-1])
        heads = (np.cumsum(filled) - filled)[filled > 0]
        sketch = np.zeros(first[-1], dtype=np.uint64)
        sketch[filled > 0] = np.bitwise_xor.reduceat(mix(spread[order]), heads)
        owner = np.repeat(np.arange(len(sizes)), blocks)
        number = np.arange(first[-1]) - first[:-1][owner]
        where = (target[owner].astype(np.uint64) << _U(40)) | number.astype(np.uint64)
        key = mix(mix(sketch) ^ mix(where))
        # Fullest blocks first: equal blocks rank alike, so the first ``needed`` must meet.
        ranked = np.lexsort((key, -filled, owner))
        kept = ranked[number < needed[owner]]
        keys.append(key[kept])
        owners.append(ids[owner[kept]])
    return np.concatenate(keys), np.concatenate(owners)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def document_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's identity ``node`` and its ``SKETCH``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in chunks(batch.column("text")):
                hashes, begin = shingle_sets(data, offsets, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first),
                     pa.array(np.diff(begin)), _signed(set_ids(hashes, begin)),
                     *[pa.array(x) for x in parity_sketch(hashes, begin).T]],
                    names=["doc_id", "n_shingles", "node", *SKETCH])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_shingles long, node long, "
               + ", ".join(f"{b} long" for b in SKETCH))


def _block_keys(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in chunks(batch.column("text")):
                hashes, begin = shingle_sets(data, offsets, size)
                ids = set_ids(hashes, begin)
                _, one = np.unique(ids, return_index=True)  # equal sets sketch alike
                again = np.ones(len(ids), dtype=bool)
                again[one] = False
                kept = np.repeat(~again, np.diff(begin))
                sizes = np.where(again, 0, np.diff(begin))
                keys, owners = sketch_keys(hashes[kept], np.concatenate([[0], np.cumsum(sizes)]),
                                           ids, percent)
                yield pa.RecordBatch.from_arrays([_signed(keys), _signed(owners)],
                                                 names=["block", "node"])

    return docs.select("text").mapInArrow(sketch, "block long, node long")


def texts_of(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """``node`` and ``text`` of the ``chosen`` documents, a table of ``doc_id`` and ``node``.

    A filter of fixed size drops most other documents where they are read, so that their texts
    are not shuffled for the join.
    """
    hashed = F.xxhash64("doc_id").alias("hash")
    bitmap = docs.sparkSession.sparkContext.broadcast(
        membership_filter(chosen.select(hashed), "hash"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.asarray(batch.column("hash")).view(np.uint64)
            yield batch.select(["doc_id", "text"]).filter(pa.array(may_hold(bitmap.value, hashes)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    likely = docs.select("doc_id", "text", hashed).mapInArrow(pick, f"doc_id {kind}, text string")
    return likely.join(chosen, "doc_id").select("node", "text")


def verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, compared on whole texts."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sets = []
                for side in ("text_a", "text_b"):
                    sides = []
                    for _, _, data, offsets in chunks(part.column(side)):
                        hashes, begin = shingle_sets(data, offsets, size)
                        sides += np.split(hashes, begin[1:-1])
                    sets.append(sides)
                linked = []
                for a, b in zip(*sets):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    linked.append(100 * common >= percent * (len(a) + len(b) - common) > 0)
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    pairs = stored(pairs, "pairs")
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sketches of ``a`` and ``b`` allow a link between sets of their sizes."""
    apart = sum((F.bit_count(F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}"))) for x in SKETCH),
                F.lit(0))
    return apart * (100 + percent) <= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")) * (
        100 - percent)


def similar_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame | None:
    """``node`` and ``component`` of every set that is similar to another one."""
    blocks = _block_keys(docs, size, percent)
    group = Window.partitionBy("block")
    shared = stored(blocks.withColumn("least", F.min("node").over(group))
                    .withColumn("most", F.max("node").over(group))
                    .withColumn("n", F.count(F.lit(1)).over(group))
                    .where("least != most").select("block", "node", "n").distinct(),
                    "shared-blocks")
    if shared.isEmpty():
        return None
    # The node that agrees with most others is closest to the middle of its group.
    weight = stored(shared.groupBy("node").agg(F.sum("n").alias("weight")), "weights")
    nodes = weight.select("node")
    one_each = stored(sets.join(nodes, "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("doc_id")), "candidates")  # stored, so Spark knows if it is small
    texts = stored(texts_of(docs, one_each), "candidate-texts")

    sketches = stored(sets.join(nodes, "node", "left_semi").dropDuplicates(["node"]).select(
        "node", F.struct("n_shingles", *SKETCH).alias("sketch")), "sketches")
    # At first every node is a component of its own, and so every shared block is open.
    open_ = stored(shared.drop("n").join(weight, "node").withColumn("component", F.col("node")),
                   "open-blocks")
    grouped = pivots = None
    for turn in range(PIVOTS + 1):
        if turn:
            placed = stored(open_.drop("component").join(label, "node"), "placed-blocks")
            mixed = placed.groupBy("block").agg(F.min("component").alias("low"),
                                                F.max("component").alias("high")).where("low != high")
            open_ = stored(placed.join(stored(mixed.select("block"), "open"), "block"), "open-blocks")
            if open_.isEmpty():
                break
        if turn < PIVOTS:
            best = open_ if pivots is None else open_.join(pivots, ["block", "node"], "left_anti")
            pivot = stored(best.groupBy("block").agg(F.max(F.struct(
                "weight", "node", "component")).alias("p")), "pivots")
            middle = sketches.select(F.col("node").alias("middle"), F.col("sketch").alias("other"))
            pairs = (open_.join(pivot, "block").where("component != p.component")
                     .select(F.col("node"), F.col("p.node").alias("middle")).distinct()
                     .join(sketches, "node").join(middle, "middle")
                     .where(_may_link("sketch", "other", percent)).select(
                         F.least("node", "middle").alias("a"),
                         F.greatest("node", "middle").alias("b")))
            used = pivot.select("block", F.col("p.node").alias("node"))
            pivots = used if pivots is None else pivots.unionByName(used)
        else:  # whatever is still apart, pair by pair; pivots have met everyone
            rest = stored(open_.join(pivots, ["block", "node"], "left_anti")
                          .join(sketches, "node"), "rest")
            other = rest.select("block", F.col("node").alias("b"), F.col("sketch").alias("other"),
                                F.col("component").alias("component_b"))
            pairs = rest.withColumnRenamed("node", "a").join(other, "block").where(
                F.expr("a < b and component != component_b")
                & _may_link("sketch", "other", percent)).select("a", "b")
        links = verified(pairs.distinct(), texts, size, percent)
        if grouped is not None:
            links = links.unionByName(grouped.toDF("a", "b"))
        grouped = stored(components(links), "components")
        label = nodes.join(grouped, "node", "left").select(
            "node", F.coalesce("component", "node").alias("component"))
    return grouped


def near_duplicate_groups(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """One row per document: the size of its set and the smallest ``doc_id`` it is linked to."""
    sets = stored(document_sets(docs, size), "document-sets")
    grouped = similar_sets(docs, sets, size, percent)
    first = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_doc"))
    if grouped is not None:
        first = stored(first, "first-documents")
        placed = stored(first.join(grouped, "node", "left").select(
            "node", "first_doc", F.coalesce("component", "node").alias("component")), "placed")
        lowest = stored(placed.groupBy("component").agg(F.min("first_doc").alias("first_doc")),
                        "lowest")
        first = placed.drop("first_doc").join(lowest, "component").select("node", "first_doc")
    first = stored(first, "set-components")
    return sets.join(first, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce(F.when(F.col("n_shingles") > 0, F.col("first_doc")),
                                           F.col("doc_id")).alias("component_id"))


def keep_one_each(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group, with its columns as they are."""
    verdicts = near_duplicate_groups(docs, size, percent).groupBy("doc_id").agg(
        F.max(F.col("doc_id") == F.col("component_id")).alias("kept"))
    # Mostly few documents leave. Looking those up spares moving the texts of all others.
    dropped = stored(verdicts.where("not kept").select("doc_id"), "near-duplicates")
    return (docs.where(F.col("doc_id").isNotNull()).join(dropped, "doc_id", "left_anti")
            .select(*docs.columns))
