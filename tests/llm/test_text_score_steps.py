"""Texts are read one bit position at a time, and every bit of every code once."""

import numpy as np
import pyarrow as pa

from tidewell.llm import mixture_scores
from tidewell.llm.kernels import rolling, span_hash, spans


def _book(words):
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    starts = np.append(0, ends[:-1])
    tokens = np.sort(span_hash(rolling(data), starts, ends).view(np.int64))
    return mixture_scores.codebook(tokens, np.zeros((len(tokens), 3)),
                                   np.arange(1.0, len(tokens) + 1), 3)


def test_a_step_holds_one_bit_position_of_the_tokens_that_reach_it():
    book = _book(["a", "bb", "ccc", "é"])
    texts = pa.array(["a bb a", None, "ccc é unseen a"])
    for _, size, _, _, place, stretches in mixture_scores.read_texts(book, texts):
        assert size.tolist() == [4, 1, 5]
        for order, steps in stretches:
            assert sorted(order) == list(range(10))
            read, length = np.zeros(10, np.int64), np.zeros(10, np.int64)
            for at, (values, slots, spot) in enumerate(steps):
                assert spot == at and slots.shape[1] == len(values) > 0
                tokens = order[-len(values):]
                read[tokens] = read[tokens] * 2 + values
                length[tokens] += 1
            for token in range(10):
                own = (book.codes[place[token]], book.lengths[place[token]]) \
                    if place[token] >= 0 else book.shared
                assert (read[token], length[token]) == tuple(own)


def test_spans_are_strings():
    data = np.frombuffer("añb c".encode(), np.uint8)
    assert spans(data, np.array([0, 5, 0]), np.array([4, 6, 0])).to_pylist() == ["añb", "c", ""]
