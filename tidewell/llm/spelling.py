"""Spelling variants: group the words of a corpus that differ by one letter.

A word is a lower-cased (A-Z) run of letters. Two words are near if one inserted,
deleted or replaced code point turns one into the other. A word's form is its
most frequent near word, if that is at least twice as frequent as the word.

Method: one edit changes the counts of a word's letters by two at most, one letter
more and one fewer. The words of each length are dealt into blocks by k-d trees over
their letter counts. A pair of blocks is searched only if their bounding boxes are in
reach of one edit. Within it the search splits both sides at the same planes, and
crosses a plane only with the words beside it, once upwards and once downwards. What is
left is compared letter by letter. The trees' planes come from at most ``SAMPLE`` words;
they decide how much is compared, never what is found.

Defined results: NULL and empty texts have no words; repeated rows count as often as
they occur; words of any length are compared whole; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.kernels import chunks, lower_ascii, rolling, span_hash, words
from tidewell.llm.storage import shuffled, stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
SAMPLE = 200_000
BLOCK_LETTERS = 80_000  # letters in a block of words: about 8,000 words of ten letters
LEAF_PAIRS = 1 << 16

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_BLANK = np.uint8(32)
_TWO_BYTES = 0xC3  # first UTF-8 byte of U+00C0 to U+00FF

# Dimension of a code point: 26 for a to z, six more shared by U+00C0 to U+00FF.
DIMENSIONS = 32
_DIMENSION = 26 + np.arange(256) % 6
_DIMENSION[97:123] = np.arange(26)


# -- counting ----------------------------------------------------------------

def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table.astype(np.uint32)


_CRC = _crc_table()


def keyed_crc32(keys: list[str], owner: np.ndarray, data: np.ndarray, starts: np.ndarray,
                ends: np.ndarray) -> np.ndarray:
    """crc32 of ``<key>:<span>`` for many short byte spans; ``owner`` gives each span's key."""
    begun = np.array([zlib.crc32(f"{k}:".encode()) for k in keys], dtype=np.uint32)
    state = ~begun[owner]
    at, left = starts, np.arange(len(starts))
    while len(left):
        state[left] = _CRC[(state[left] ^ data[at]) & 255] ^ (state[left] >> np.uint32(8))
        more = at + 1 < ends[left]
        at, left = at[more] + 1, left[more]
    return ~state


def _count_runs(keys: list[str], data: np.ndarray, offsets: np.ndarray, drop_every: int | None,
                least: int) -> Counter:
    two = data == _TWO_BYTES
    inside = _LETTER[data] | two
    inside[1:] |= two[:-1]
    starts, ends, first = words(np.where(inside, data, _BLANK), offsets)
    owner = np.repeat(np.arange(len(keys)), np.diff(first))
    before = np.concatenate([[0], np.cumsum(two)])
    long_enough = ends - starts - (before[ends] - before[starts]) >= least
    starts, ends, owner = starts[long_enough], ends[long_enough], owner[long_enough]
    data = lower_ascii(data)
    found: Counter = Counter()
    if drop_every:
        crc = keyed_crc32(keys, owner, data, starts, ends)
        hit = crc % np.uint32(drop_every) == 0
        for s, e, h in zip(starts[hit].tolist(), ends[hit].tolist(), crc[hit].tolist()):
            word = data[s:e].tobytes().decode()
            at = h % len(word)
            if len(word) > least:
                found[word[:at] + word[at + 1:]] += 1
        starts, ends = starts[~hit], ends[~hit]
    _, one, n = np.unique(span_hash(rolling(data), starts, ends), return_index=True,
                          return_counts=True)
    for s, e, times in zip(starts[one].tolist(), ends[one].tolist(), n.tolist()):
        found[data[s:e].tobytes().decode()] += times
    return found


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT, drop_every: int | None = None) -> DataFrame:
    """``word`` and ``n``: the words of all texts that are long and frequent enough.

    ``drop_every`` plants spelling errors, to measure how many are found: where it
    divides h = crc32(``<doc_id>:<word>``), the word loses its code point h % length.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [str(k) for k in batch.column(0).to_pylist()]
            for first, end, data, offsets in chunks(batch.column(1)):
                found = _count_runs(keys[first:end], data, offsets, drop_every, least_letters)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                    names=["word", "n"])

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


# -- k-d trees over letter counts ----------------------------------------------

def spell(words: list[str]) -> np.ndarray:
    """One row of code points per word; all words have the same length."""
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(letters), DIMENSIONS), dtype=np.int32)
    rows = np.arange(len(letters))
    for column in letters.T:
        counts[rows, _DIMENSION[column]] += 1
    return counts


def _plane(points: np.ndarray) -> tuple[int, int] | None:
    """Dimension of greatest spread and its median; None if all points are equal."""
    axis = int(points.var(axis=0).argmax())
    values = points[:, axis]
    top = values.max()
    return None if top == values.min() else (axis, int(min(np.median(values), top - 1)))


def plant(points: np.ndarray, most: float) -> tuple | None:
    """A k-d tree with at most ``most`` points a leaf: (axis, split, lower tree, upper tree)."""
    plane = _plane(points) if len(points) > most else None
    if plane is None:
        return None
    low = points[:, plane[0]] <= plane[1]
    return (*plane, plant(points[low], most), plant(points[~low], most))


def leaf_of(tree: tuple | None, points: np.ndarray) -> np.ndarray:
    """Number of the leaf that each point falls into."""
    leaf = np.zeros(len(points), dtype=np.int64)
    todo, n = [(tree, np.arange(len(points)))], 0
    while todo:
        node, rows = todo.pop()
        if node is None:
            leaf[rows] = n
            n += 1
        else:
            low = points[rows, node[0]] <= node[1]
            todo += [(node[2], rows[low]), (node[3], rows[~low])]
    return leaf


def in_reach(a: np.ndarray, b: np.ndarray, grown: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of letter counts that one edit may join, each pair once.

    ``grown`` is 1 if the words of ``b`` are one letter longer than those of ``a``, else 0.
    Both sides are split at the same plane; a pair on either side of it must touch it.
    """
    bits = np.uint32(1) << np.arange(DIMENSIONS, dtype=np.uint32)
    odd_a, odd_b = ((x & 1).astype(np.uint32) @ bits for x in (a, b))
    todo = [(np.arange(len(a)), np.arange(len(b)), 1, 1 - grown)]
    while todo:
        i, j, more, fewer = todo.pop()
        if not len(i) or not len(j):
            continue
        plane = None
        if len(i) * len(j) > LEAF_PAIRS:
            plane = _plane(b[j]) or _plane(a[i])
        if plane is None:
            step = max(LEAF_PAIRS // len(j), 1)
            for at in range(0, len(i), step):
                x, y = np.nonzero(np.bitwise_count(odd_a[i[at:at + step], None] ^ odd_b[j])
                                  <= 2 - grown)
                yield i[at + x], j[y]
            continue
        axis, split = plane
        u, v = a[i, axis], b[j, axis]
        todo += [(i[u <= split], j[v <= split], more, fewer), (i[u > split], j[v > split], more, fewer)]
        if more:
            todo.append((i[u == split], j[v == split + 1], more - 1, fewer))
        if fewer:
            todo.append((i[u == split + 1], j[v == split], more, fewer - 1))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether row by row one replaced, or one inserted, letter turns ``a`` into ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    head = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return head + tail >= a.shape[1]


def _best(i: np.ndarray, j: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``i``, how often each occurs, and its ``j`` of largest ``n`` (then smallest)."""
    order = np.lexsort((j, -n[j], i))
    own, at, times = np.unique(i[order], return_index=True, return_counts=True)
    return own, times, j[order][at]


# -- the search ------------------------------------------------------------------

def word_blocks(words: DataFrame) -> DataFrame:
    """The words, packed into blocks of similar letter counts: ``block`` and sorted ``members``."""
    total = words.count()
    every = -(-total // SAMPLE) or 1
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").toPandas()
    trees = {}
    for length, group in sample.groupby(sample["word"].str.len())["word"]:
        most = max(BLOCK_LETTERS / length / every, 1)
        trees[length] = plant(letter_counts(spell(group.tolist())), most)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for length, group in frame.groupby(frame["word"].str.len()):
                points = letter_counts(spell(group["word"].tolist()))
                yield pa.RecordBatch.from_pandas(
                    group.assign(length=np.int32(length), leaf=leaf_of(trees.get(length), points)),
                    preserve_index=False)

    placed = stored(words.mapInArrow(place, "word string, n long, length int, leaf long"), "words")
    # A leaf that the sample made too large is dealt into parts by hash.
    parts = placed.groupBy("length", "leaf").agg(
        F.ceil(F.count(F.lit(1)) * F.first("length") / F.lit(2 * BLOCK_LETTERS)).alias("parts"))
    return (placed.join(parts, ["length", "leaf"])
            .groupBy("length", "leaf", F.pmod(F.xxhash64("word"), "parts").alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct("word", "n"))).alias("members"))
            .select(F.concat_ws("-", "length", "leaf", "part").alias("block"), "members"))


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """``a`` and ``b``: the blocks that one edit may join, each pair once.

    Every task gets the bounding boxes of all blocks: one for thousands of words.
    """
    def box(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                letters = spell(members.values.field("word").to_pylist())
                points = letter_counts(letters)
                yield pa.RecordBatch.from_pylist([{
                    "block": block, "length": letters.shape[1],
                    "low": points.min(axis=0).tolist(), "high": points.max(axis=0).tolist()}])

    boxes = (blocks.mapInArrow(box, "block string, length long, low array<long>, high array<long>")
             .toPandas().sort_values(["length", "block"], ignore_index=True))
    names, lengths = boxes["block"].tolist(), boxes["length"].to_numpy()
    low, high = (np.array(boxes[c].tolist(), dtype=np.int64).reshape(-1, DIMENSIONS)
                 for c in ("low", "high"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column(0).to_pylist():
                j = np.arange(i, np.searchsorted(lengths, lengths[i] + 2))
                more = np.maximum(low[j] - high[i], 0).sum(axis=1)
                fewer = np.maximum(low[i] - high[j], 0).sum(axis=1)
                j = j[(more <= 1) & (fewer <= 1 - (lengths[j] - lengths[i]))]
                yield pa.RecordBatch.from_pylist([{"a": names[i], "b": names[k]} for k in j])

    return blocks.sparkSession.range(len(names)).mapInArrow(pair, "a string, b string")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words between two blocks: per word their number and the most frequent one."""
    for batch in batches:
        for row in range(len(batch)):
            same = batch.column("a")[row] == batch.column("b")[row]
            sides = [batch.column(c)[row].values for c in ("left", "right")]
            words = [s.field("word").to_pylist() for s in sides]
            n = [s.field("n").to_numpy() for s in sides]
            letters = [spell(w) for w in words]
            grown = letters[1].shape[1] - letters[0].shape[1]
            near = [(np.empty(0, dtype=np.int64),) * 2]
            for i, j in in_reach(*map(letter_counts, letters), grown):
                if same:
                    i, j = i[i < j], j[i < j]
                real = one_edit(letters[0][i], letters[1][j])
                near.append((i[real], j[real]))
            i, j = (np.concatenate(x) for x in zip(*near))
            for one, two, own, other in ((i, j, 0, 1), (j, i, 1, 0)):
                at, times, best = _best(one, two, n[other])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([words[own][k] for k in at.tolist()], pa.string()),
                     pa.array(times, pa.int64()), pa.array(-n[other][best], pa.int64()),
                     pa.array([words[other][k] for k in best.tolist()], pa.string())],
                    names=["word", "n_near", "rare", "other"])


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``best`` and ``best_n`` for every word of ``words`` that has a near one."""
    blocks = stored(word_blocks(words), "word-blocks")
    a, b = (shuffled(blocks.select(F.col("block").alias(key), F.col("members").alias(side)))
            for key, side in (("a", "left"), ("b", "right")))
    found = _block_pairs(blocks).join(a, "a").join(b, "b").mapInArrow(
        _search, "word string, n_near long, rare long, other string")
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                      F.min(F.struct("rare", "other")).alias("best"))
            .select("word", "n_near", F.col("best.other").alias("best"),
                    (-F.col("best.rare")).alias("best_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: forms followed to the last, twice as far in every round.

    A form is twice as frequent as its word, so no chain is longer than the logarithm
    of the largest count.
    """
    up = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        on = up.select(F.col("word").alias("root"), F.col("root").alias("next"))
        up = stored(up.join(on, "root", "left")
                    .select("word", F.coalesce("next", "root").alias("root"),
                            F.col("next").isNotNull().alias("moved")), "roots")
        if up.where("moved").isEmpty():
            return up.drop("moved")
        up = up.drop("moved")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS,
                      least_count: int = LEAST_COUNT, ratio: int = 2,
                      drop_every: int | None = None) -> DataFrame:
    """Every word of the corpus with its form and the root of its group.

    Returns ``word``, ``form`` (NULL without one), ``root`` (the word itself without a
    form), ``n``, ``n_near`` and ``form_n``.
    """
    words = stored(count_words(docs, least_letters, least_count, drop_every), "word-counts")
    near = words.join(near_words(words), "word", "left").withColumn(
        "has_form", F.coalesce(F.col("best_n") >= ratio * F.col("n"), F.lit(False)))
    rows = stored(near.select(
        "word", F.when(F.col("has_form"), F.col("best")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("has_form"), F.col("best_n")).alias("form_n")), "near-words")
    return (rows.join(_roots(rows.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"),
                    "n", "n_near", "form_n"))
