"""Language identification with error-correcting output codes.

Every language gets a codeword of +1/-1 bits. One binary classifier per bit
(naive Bayes over hashed byte trigrams) tells the two halves of the languages
apart, and decoding picks the codeword with the smallest total logistic loss.
A second-best codeword with nearly the same loss flags the text as ambiguous.

The trigram counts behind the classifiers come from every labelled document.
The model holds ``BUCKETS`` numbers per bit, whatever the size of the corpus.

Defined results: NULL text and text without a letter is ``und`` with score 0,
as is every text if nothing was labelled; rows with a NULL label are not
learned from; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.kernels import chunks, lower_ascii, mix

BUCKETS = 1 << 14
UNDETERMINED = "und"
EVIDENCE = 48  # trigrams after which a longer text adds no more certainty
AMBIGUOUS = 0.8


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray    # language x bit, +1 or -1
    weights: np.ndarray  # bit x bucket, log odds of +1


def codewords(count: int) -> np.ndarray:
    """Distinct +1/-1 codewords: every split of the languages up to 6, else 16 or more of them."""
    if count == 1:
        return np.ones((1, 1), dtype=np.int8)
    if count <= 6:
        splits = [s for s in product((1, -1), repeat=count) if s[0] == 1 and -1 in s]
        return np.array(splits, dtype=np.int8).T
    bits = max(16, 10 * int(np.ceil(np.log2(count))))
    seeds = np.arange(count * bits, dtype=np.uint64).reshape(count, bits)
    for attempt in range(100):
        codes = np.where(mix(seeds + np.uint64(attempt << 40)) >> np.uint64(63), 1, -1)
        usable = np.abs(codes.sum(axis=0)) < count
        if len(np.unique(codes[:, usable], axis=0)) == count:
            return codes[:, usable].astype(np.int8)
    raise ValueError(f"no code found for {count} languages")


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that ends at each byte; texts start after two spaces."""
    low = lower_ascii(data).astype(np.uint32)
    one, two = np.roll(low, 1), np.roll(low, 2)
    starts = offsets[:-1][np.diff(offsets) > 0]
    one[starts] = two[starts] = 32
    longer = offsets[:-1][np.diff(offsets) > 1]
    two[longer + 1] = 32
    code = (two * np.uint32(65537) + one * np.uint32(257) + low) * np.uint32(2654435761)
    return (code >> np.uint32(18)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.asarray(batch.column("lang").to_pylist(), dtype=object)
        for first, end, data, offsets in chunks(batch.column("text")):
            grams, sizes = _trigrams(data, offsets), np.diff(offsets)
            names, which = np.unique(langs[first:end].astype(str), return_inverse=True)
            owner = np.repeat(which, sizes)
            counts = np.bincount(owner * BUCKETS + grams, minlength=len(names) * BUCKETS)
            for name, row in zip(names, counts.reshape(len(names), BUCKETS)):
                totals[name] = totals.get(name, 0) + row
    for name, row in totals.items():
        used = np.flatnonzero(row)
        yield pa.RecordBatch.from_arrays(
            [pa.array([str(name)] * len(used)), pa.array(used), pa.array(row[used])],
            names=["lang", "bucket", "n"])


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of every row with a label."""
    rows = (labelled.where(F.col("lang").isNotNull()).select("text", "lang")
            .mapInArrow(_count_trigrams, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
            .orderBy("lang", "bucket").collect())  # at most languages x BUCKETS rows
    languages = tuple(sorted({r["lang"] for r in rows}))
    if not languages:
        return LanguageModel((), np.ones((0, 0)), np.ones((0, BUCKETS)))
    counts = np.full((len(languages), BUCKETS), 0.5)
    place = {name: i for i, name in enumerate(languages)}
    for r in rows:
        counts[place[r["lang"]], r["bucket"]] += r["n"]
    share = counts / counts.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((codes.shape[1], BUCKETS), dtype=np.float32)
    for b in range(codes.shape[1]):
        plus, minus = codes[:, b] == 1, codes[:, b] == -1
        if minus.any():
            weights[b] = np.log(share[plus].mean(axis=0) / share[minus].mean(axis=0))
    return LanguageModel(languages, codes, weights)


_LETTER = np.zeros(256, dtype=np.int32)
_LETTER[97:123] = 1


def decode(model: LanguageModel, data: np.ndarray, offsets: np.ndarray,
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language index (-1: none), its score, and whether a rival is close, per text."""
    count = len(offsets) - 1
    sizes = np.diff(offsets)
    filled = np.flatnonzero(sizes)
    best, score = np.full(count, -1), np.zeros(count)
    close = np.zeros(count, dtype=bool)
    if not len(filled) or not model.languages:
        return best, score, close
    starts = offsets[:-1][filled]
    grams = _trigrams(data, offsets)
    margins = np.stack([np.add.reduceat(w[grams], starts, dtype=np.float64)
                        for w in model.weights], axis=1)
    margins *= (np.minimum(sizes[filled], EVIDENCE) / sizes[filled])[:, None]
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None, :, :]).mean(axis=2)
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    likely /= likely.sum(axis=1, keepdims=True)
    letters = np.add.reduceat(_LETTER[lower_ascii(data)], starts) > 0
    for i in np.flatnonzero(~letters):  # only texts without an ASCII letter
        at = filled[i]
        text = data[offsets[at]:offsets[at + 1]].tobytes().decode("utf-8", "replace")
        letters[i] = any(c.isalpha() for c in text)
    best[filled] = np.where(letters, likely.argmax(axis=1), -1)
    score[filled] = np.where(letters, likely.max(axis=1), 0)
    if len(model.languages) > 1:
        top = np.sort(likely, axis=1)
        close[filled] = letters & (top[:, -2] > AMBIGUOUS * top[:, -1])
    return best, score, close


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``lang_pred``, ``score`` from 0 to 1, and ``ambiguous``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            parts = [decode(shared.value, data, offsets)
                     for _, _, data, offsets in chunks(batch.column("text"))]
            if not parts:
                continue
            best, score, close = (np.concatenate(p) for p in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(close)], names=["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
