"""Language-model scores of running text, from mixed bit predictions.

A text is read as lower-cased (A-Z) words and one end mark. Frequent words have
short bit codes, and the model predicts a text's codes bit by bit, in order. Its
hashed contexts are the word before, the two words before, the word before the
last one, and none; ``context_mixing`` weighs their opinions. So a word's
probability depends on where it stands.

All other words share one code. What follows it tells the word: its share of the
training tokens among such words or, with the probability of meeting a new word,
its spelling, predicted from the letters before by a second model of the same
kind. That part is the same wherever the word stands, so it is computed once per
distinct word and reaches the texts through a broadcast of at most ``FREQUENT``
rows or, for words rarer still, through a join.

``score`` is the log10 probability of the whole text, and ``bits_per_byte`` the
same in bits, spread over the text's UTF-8 bytes and one for the end mark. Beside
them a plain score is given: the smoothed share of each token in the training texts.

Defined results: NULL, empty and wordless texts consist of the end mark alone;
repeated rows are scored one by one and learned from as often as they occur;
without training texts every count is 0. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm import context_mixing
from tidewell.llm.context_mixing import BitModel, slots_of
from tidewell.llm.kernels import chunks, lower_ascii, mix, rolling, span_hash, spans, words
from tidewell.llm.storage import stored

FREQUENT = 1 << 20
SMOOTHING = 0.1
END = "\n"            # cannot be part of a word
STRETCH = 20_000     # tokens that are predicted at once
_U = np.uint64
_END_HASH = int(span_hash(rolling(np.array([10], np.uint8)), np.array([0]), np.array([1]))[0])


def spell(column: pa.Array, limit: int) -> Iterator[tuple[int, int, np.ndarray, Iterator]]:
    """Words as bytes with a closing blank: first and end row, each byte's word, the bits."""
    for first, end, data, offsets in chunks(column, limit):
        size = np.diff(offsets) + 1
        begin = np.concatenate([[0], np.cumsum(size)])
        letters = np.full(begin[-1], 32, dtype=np.uint64)
        owner = np.repeat(np.arange(len(size)), size)
        place = np.arange(begin[-1]) - begin[:-1][owner]
        letters[place < size[owner] - 1] = data
        context = np.ones(len(letters), dtype=np.uint64)
        contexts, reach = [], 0
        for back in (1, 2, 3, 5):
            for step in range(reach, back):
                previous = np.where(place > step, np.roll(letters, step + 1), _U(0))
                context = context * _U(0x100000001B3) + previous + _U(1)
            contexts.append(mix(context + _U(back << 56)))
            reach = back
        yield first, end, owner, _letter_bits(letters, np.minimum(place, 7) * 8, np.stack(contexts))


def _letter_bits(letters: np.ndarray, spots: np.ndarray, contexts: np.ndarray,
                 ) -> Iterator[context_mixing.Step]:
    for bit in range(8):
        known = (letters >> _U(8 - bit)) | _U(1 << bit)
        yield (letters >> _U(7 - bit) & _U(1)).astype(np.int64), slots_of(contexts, known), \
            spots + bit


def word_scores(model: BitModel, column: pa.Array) -> np.ndarray:
    """Natural logarithm of the probability of each word's spelling."""
    out = np.zeros(len(column))
    for first, end, owner, steps in spell(column, 200_000):
        total = sum(context_mixing.log_chances(model, step) for step in steps)
        out[first:end] = np.bincount(owner, total, minlength=end - first)
    return out


@dataclass(frozen=True)
class Codebook:
    """Frequent tokens in the order of their hashes, and what a text's score takes from each."""

    tokens: np.ndarray
    values: np.ndarray   # known, plain score, score of what follows the shared code
    codes: np.ndarray
    lengths: np.ndarray  # 0: the token has the shared code
    shared: tuple[int, int]


def codebook(tokens: np.ndarray, values: np.ndarray, counts: np.ndarray, others: int) -> Codebook:
    """Prefix-free codes, about as long as a token is improbable. Count 0: no code of its own."""
    count = np.append(counts, max(others, 1)).astype(np.float64)
    with np.errstate(divide="ignore"):
        length = np.where(count > 0, np.ceil(np.log2(count.sum() / count)), 0).astype(np.int64)
    coded = np.flatnonzero(count > 0)
    coded = coded[np.argsort(length[coded], kind="stable")]
    longest = length[coded[-1]]
    room = np.int64(1) << (longest - length[coded])
    code = np.zeros(len(count), dtype=np.int64)
    code[coded] = (np.cumsum(room) - room) >> (longest - length[coded])
    return Codebook(tokens, values, code[:-1], length[:-1], (int(code[-1]), int(length[-1])))


def read_texts(book: Codebook, column: pa.Array) -> Iterator[tuple]:
    """First row, tokens per text, each token's hash, text, place in the book (-1: none), bits."""
    for top, bottom, data, offsets in chunks(column):
        low = lower_ascii(data)
        starts, ends, first = words(low, offsets)
        size = np.diff(first) + 1
        doc = np.repeat(np.arange(bottom - top), size)
        token = np.full(len(doc), _END_HASH, dtype=np.uint64)
        is_word = np.ones(len(doc), dtype=bool)
        is_word[np.cumsum(size) - 1] = False
        token[is_word] = span_hash(rolling(low), starts, ends)
        unique, which = np.unique(token.view(np.int64), return_inverse=True)
        place = np.full(len(unique), -1)
        if len(book.tokens):
            near = np.minimum(np.searchsorted(book.tokens, unique), len(book.tokens) - 1)
            place = np.where(book.tokens[near] == unique, near, -1)
        place = place[which]
        yield top, size, token.view(np.int64), doc, place, _code_bits(book, token, size, place)


def _code_bits(book: Codebook, token: np.ndarray, size: np.ndarray, place: np.ndarray,
               ) -> Iterator[tuple[np.ndarray, Iterator[context_mixing.Step]]]:
    """For each stretch its tokens, those with the longest codes last, and the steps."""
    last, second = np.roll(token, 1), np.roll(token, 2)
    opening = np.cumsum(size) - size
    last[opening] = second[opening] = _U(_END_HASH)  # nothing is known from the text before
    contexts = np.stack([np.zeros_like(token), mix(second + _U(1)), mix(last),
                         mix(mix(last) + second)])
    length, code = np.full(len(token), book.shared[1]), np.full(len(token), book.shared[0])
    own = place >= 0
    own[own] = book.lengths[place[own]] > 0
    length[own], code[own] = book.lengths[place[own]], book.codes[place[own]]
    code |= np.int64(1) << length  # sorts by length
    for start in range(0, len(token), STRETCH):
        order = np.argsort(code[start:start + STRETCH]) + start
        yield order, _stretch_bits(code[order], length[order], np.take(contexts, order, axis=1))


def _stretch_bits(code: np.ndarray, length: np.ndarray, contexts: np.ndarray,
                  ) -> Iterator[context_mixing.Step]:
    """The first bit of all tokens, then the second of those that have one, and so on."""
    for read in range(length[-1]):
        first = np.searchsorted(length, read, side="right")
        left = length[first:] - read
        known = code[first:] >> (left - 1)
        yield (known & 1, slots_of(contexts[:, first:], (known >> 1).view(np.uint64)),
               min(read, context_mixing.SPOTS - 1))


def _is_trained(doc_id: Column, folds: int, held_out: int) -> Column:
    return F.crc32(doc_id.cast("string")) % folds != held_out


def vocabulary(texts: DataFrame) -> DataFrame:
    """Every distinct token of ``text``: ``token``, ``word``, how often in all and if ``trained``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trained = np.asarray(batch.column("trained").to_pylist(), dtype=bool)
            for top, bottom, data, offsets in chunks(batch.column("text")):
                low = lower_ascii(data)
                starts, ends, first = words(low, offsets)
                hashes = span_hash(rolling(low), starts, ends)
                used = np.repeat(trained[top:bottom], np.diff(first))
                tokens, one, which, n = np.unique(hashes, return_index=True, return_inverse=True,
                                                  return_counts=True)
                learned = np.bincount(which, used, minlength=len(tokens)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(tokens, _U(_END_HASH)).view(np.int64)),
                     spans(low, np.append(starts[one], 0), np.append(ends[one], 0)),
                     pa.array(np.append(n, bottom - top)),
                     pa.array(np.append(learned, trained[top:bottom].sum()))],
                    names=["token", "word", "n_all", "n_trained"])

    return (texts.mapInArrow(count, "token long, word string, n_all long, n_trained long")
            .groupBy("token", "word").agg(F.sum("n_all").alias("n_all"),
                                          F.sum("n_trained").alias("n_trained")))


def score_texts(docs: DataFrame, folds: int = 10, held_out: int = 0) -> DataFrame:
    """One row per document: token counts, the plain score and the model's (log10).

    Texts whose ``crc32(doc_id) mod folds`` is ``held_out`` are not learned from.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    trained = _is_trained(F.col("doc_id"), folds, held_out)
    types = stored(vocabulary(docs.select("text", trained.alias("trained"))), "vocabulary")
    every = types.agg(F.sum("n_all")).first()[0] or 0
    # Tokens that make up at least 1 / FREQUENT of the corpus number FREQUENT at most.
    often = F.col("n_all") * FREQUENT >= every
    # Words met once stand for new ones: they teach the model where those turn up.
    has_code = often & (F.col("n_trained") > 1)
    total, distinct, others, once, twice = (x or 0 for x in types.agg(
        F.sum("n_trained"), F.sum((F.col("n_trained") > 0).cast("long")),
        F.sum(F.when(~has_code, F.col("n_trained"))), F.sum((F.col("n_trained") == 1).cast("long")),
        F.sum((has_code & (F.col("n_trained") == 2)).cast("long"))).first())
    novel = min(max(once, 1) / max(others + 2 * twice, 1), 0.99)  # Good-Turing share of new words
    letters = spark.sparkContext.broadcast(context_mixing.fit(
        types.where((F.col("n_trained") > 0) & (F.col("word") != END)).select("word"),
        lambda batch: ([step] for *_, steps in spell(batch.column("word"), 40_000)
                       for step in steps)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.asarray(batch.column("n_trained")).astype(np.float64)
            coded = np.asarray(batch.column("coded").to_pylist(), dtype=bool)
            plain = np.log10((n + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
            rest = np.zeros(len(n))
            spelled = np.log(novel) + word_scores(
                letters.value, batch.column("word").filter(pa.array(~coded)))
            with np.errstate(divide="ignore"):
                whole = np.log((1 - novel) * n[~coded] / max(others, 1))
            rest[~coded] = np.logaddexp(whole, spelled) / np.log(10)
            yield pa.RecordBatch.from_arrays(
                [batch.column("token"), batch.column("often"), pa.array(np.where(coded, n, 0)),
                 pa.array((n > 0).astype(np.int64)), pa.array(plain), pa.array(rest)],
                names=["token", "often", "count", "known", "plain", "rest"])

    scored = stored(types.select("token", "word", "n_trained", often.alias("often"),
                                 has_code.alias("coded")).mapInArrow(
        score, "token long, often boolean, count double, known long, plain double, rest double"),
        "token-scores")
    table = scored.where("often").orderBy("token").toArrow()
    book = spark.sparkContext.broadcast(codebook(
        np.asarray(table.column("token").combine_chunks()),
        np.stack([np.asarray(table.column(c)) for c in ("known", "plain", "rest")], axis=1),
        np.asarray(table.column("count")), others))
    model = spark.sparkContext.broadcast(context_mixing.fit(
        docs.where(trained).select("text"),
        lambda batch: (steps for *_, stretches in read_texts(book.value, batch.column("text"))
                       for _, steps in stretches)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.vstack([book.value.values, np.zeros((1, 3))])  # place -1: joined later
        for batch in batches:
            for top, size, token, doc, place, stretches in read_texts(book.value,
                                                                      batch.column("text")):
                sums = [np.bincount(doc, values[place, i], minlength=len(size)) for i in range(3)]
                chances = np.zeros(len(token))
                for order, steps in stretches:
                    total = np.zeros(len(order))
                    for step in steps:
                        total[-len(step[0]):] += context_mixing.log_chances(model.value, step)
                    chances[order] = total
                sums[2] += np.bincount(doc, chances, minlength=len(size)) / np.log(10)
                rare = np.flatnonzero(place < 0)
                # A text's own row gets a key that no token has, so that it meets nothing.
                own = mix(np.arange(len(size), dtype=np.uint64) + _U(top)).view(np.int64)
                pad = np.zeros(len(rare))
                row = pa.array(np.append(np.arange(len(size)), doc[rare]) + top)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(row), batch.column("row").take(row),
                     batch.column("n_bytes").take(row), pa.array(np.append(own, token[rare])),
                     pa.array(np.append(np.zeros(len(size), bool), np.ones(len(rare), bool))),
                     pa.array(np.append(size, pad).astype(np.int64)),
                     pa.array(np.append(sums[0], pad).astype(np.int64)),
                     pa.array(np.append(sums[1], pad)), pa.array(np.append(sums[2], pad))],
                    names=["doc_id", "row", "n_bytes", "token", "rare", "n_tokens", "n_known",
                           "base", "model"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"),
                       size.alias("n_bytes")).mapInArrow(
        add_up, f"doc_id {kind}, row long, n_bytes long, token long, rare boolean, n_tokens long, "
                "n_known long, base double, model double")
    joined = rows.join(scored.where("not often").select("token", "known", "plain", "rest"),
                       "token", "left")

    def part(own: str, other: str) -> Column:
        return F.sum(F.when(F.col("rare"), F.col(other)).otherwise(F.col(own)))

    return joined.groupBy("doc_id", "row", "n_bytes").agg(
        F.sum("n_tokens").alias("n_tokens"), part("n_known", "known").alias("n_known"),
        part("base", "plain").alias("base_score"), part("model", "rest").alias("score")).select(
        "doc_id", (~_is_trained(F.col("doc_id"), folds, held_out)).alias("held_out"), "n_tokens",
        "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score",
        (F.col("score") * (-1 / np.log10(2)) / F.col("n_bytes")).alias("bits_per_byte"))
