"""Bit predictions of several hashed contexts, mixed by weights that are learned online.

A reader turns a column into stretches, and these into steps of (values, slots, spots):
bits to predict, the slot of each context in its table, and where in its code a bit
stands (one number if it is the same for all). Small steps stay in the processor's cache. Each
context remembers how often a 0 and a 1 followed it and states log odds. The
mixer adds the log odds up, with a row of weights that a gate picks by the spot
and by how well the two longest contexts are known. A table of observed outcomes
then refines the result.

Every partition learns in one pass: it predicts a step from the stretches seen so
far and corrects the weights by the error. A stretch's bits are counted at its end. Counts of all
partitions are added up, and weights are averaged by use. The tables have a
fixed size, whatever the size of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CONTEXTS, SLOT_BITS = 4, 19
SPOTS = 64
GATES = SPOTS * 9
STEPS = 24            # cells of the refining table, between certain 0 and certain 1
RATE = 0.2            # part of a full correction that one step makes
BLOCK = 1 << 12       # slots that are added up together
SCALE = 300           # packed log odds: steps per unit
_U = np.uint64
_TABLES = (np.arange(CONTEXTS) << SLOT_BITS)[:, None]

Step = tuple[np.ndarray, np.ndarray, np.ndarray | int]


@dataclass(frozen=True)
class BitModel:
    table: np.ndarray    # per slot: log odds of a 1 and how well the context is known, packed
    weights: np.ndarray  # predictor x gate
    refined: np.ndarray  # gate x step: probability of a 1


def slots_of(contexts: np.ndarray, node: np.ndarray) -> np.ndarray:
    """Where each context keeps its counts for a node, the bits of a code read so far."""
    slots = contexts ^ (node * _U(0x9E3779B97F4A7C15))
    slots *= _U(0xD6E8FEB86659FD93)
    slots >>= _U(64 - SLOT_BITS)
    slots = slots.view(np.int64)
    slots += _TABLES
    return slots


def _knowledge(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """0 for an unseen context, 1 for one seen up to three times, else 2."""
    seen = zeros + ones
    return (seen > 0).astype(np.int16) + (seen > 3)


def _gates(spots: np.ndarray | int, known: np.ndarray) -> np.ndarray:
    return spots * 9 + (known[-1] * 3 + known[-2])


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -25, 25)))


def _mix(inputs: np.ndarray, weights: np.ndarray, gate: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->j", inputs, np.take(weights, gate, axis=1))


def _steps(mixed: np.ndarray) -> np.ndarray:
    return ((np.clip(mixed, -11.99, 11.99) + 12) * np.float32(STEPS / 24)).astype(np.int64)


def log_chances(model: BitModel, step: Step) -> np.ndarray:
    """Natural logarithm of the probability that the model gave each bit."""
    values, slots, spots = step
    packed = np.take(model.table, slots)
    gate = _gates(spots, packed[-2:] & 3)
    mixed = _mix((packed >> 2).astype(np.float32), model.weights, gate) / SCALE
    refined = np.take(model.refined, gate * STEPS + _steps(mixed))
    return np.log((_squash(np.where(values, mixed, -mixed))
                   + np.where(values, refined, 1 - refined)) / 2)


def _by_gate(spots: np.ndarray | int, gate: np.ndarray, inputs: np.ndarray, error: np.ndarray,
             doubt: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums over the bits of each gate: error times input, and doubt times squared input."""
    slopes, bends = np.zeros((2, CONTEXTS, GATES))
    steep = inputs * error
    inputs = inputs * inputs
    inputs *= doubt
    if isinstance(spots, int):  # nine gates: a matrix product adds up faster
        own = slice(spots * 9, spots * 9 + 9)
        is_in = (gate == np.arange(own.start, own.stop)[:, None]).astype(np.float32)
        slopes[:, own], bends[:, own] = steep @ is_in.T, inputs @ is_in.T
        return slopes, bends
    for i in range(CONTEXTS):
        slopes[i] = np.bincount(gate, steep[i], minlength=GATES)
        bends[i] = np.bincount(gate, inputs[i], minlength=GATES)
    return slopes, bends


def _learn(stretches: Iterator[Iterable[Step]]) -> Iterator[pa.RecordBatch]:
    pairs = np.zeros(CONTEXTS << SLOT_BITS, dtype=np.uint64)  # a slot's two counts side by side
    counts = pairs.view(np.uint32)
    weights = np.full((CONTEXTS, GATES), 1.4 / CONTEXTS, dtype=np.float32)
    met, outcomes = np.zeros(GATES), np.zeros(GATES * STEPS * 2)
    for steps in stretches:
        cells = []
        for values, slots, spots in steps:
            seen = np.take(pairs, slots).view(np.uint32)
            gate = _gates(spots, _knowledge(seen[-2:, ::2], seen[-2:, 1::2]))
            often = np.minimum(seen, 65535).astype(np.float32)
            often += np.float32(0.1)
            inputs = np.log(often[:, 1::2] / often[:, ::2])
            mixed = _mix(inputs, weights, gate)
            chance = _squash(mixed)
            error, doubt = values.astype(np.float32) - chance, chance * (1 - chance)
            slopes, bends = _by_gate(spots, gate, inputs, error, doubt)
            weights += RATE * slopes / (bends + 20)
            np.clip(weights, -1, 3, out=weights)
            met += np.bincount(gate, minlength=GATES)
            outcomes += np.bincount((gate * STEPS + _steps(mixed)) * 2 + values,
                                    minlength=len(outcomes))
            slots *= 2
            slots += values
            cells.append(slots.ravel())
        for cell in cells:
            np.add.at(counts, cell, np.uint32(1))
    learned = np.concatenate([(weights * met).ravel(), met, outcomes])
    blocks = counts.reshape(-1, BLOCK * 2)
    used = np.flatnonzero(blocks.any(axis=1))
    for some in np.array_split(used, len(used) // 64 + 1):
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int64()), pa.array([blocks[i].tobytes() for i in some],
                                                  pa.binary())], names=["block", "cells"])
    yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int64()), pa.array([learned.tobytes()])],
                                     names=["block", "cells"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the cells of equal blocks; counts leave as packed log odds."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, cells in zip(batch.column("block").to_pylist(), batch.column("cells")):
            more = np.frombuffer(cells.as_buffer(), np.float64 if block < 0 else np.uint32)
            if block in sums:
                sums[block] += more
            else:
                sums[block] = more.astype(np.float64)
    for block, cells in sums.items():
        if block >= 0:
            zeros, ones = cells[::2], cells[1::2]
            odds = np.clip(np.log((ones + 0.1) / (zeros + 0.1)), -12, 12)
            cells = np.round(odds * SCALE).astype(np.int16) * 4 + _knowledge(zeros, ones)
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()),
                                          pa.array([cells.tobytes()])], names=["block", "cells"])


def fit(rows: DataFrame, read: Callable[[pa.RecordBatch], Iterator[Iterable[Step]]]) -> BitModel:
    """Learn from all rows. Without any, every bit is as likely as not."""
    kind = "block long, cells binary"
    sums = (rows.mapInArrow(lambda batches: _learn(s for b in batches for s in read(b)), kind)
            .repartition("block").mapInArrow(_add_up, kind).toArrow())
    table = np.zeros((CONTEXTS << SLOT_BITS) // BLOCK * BLOCK, dtype=np.int16)
    cells = np.zeros(GATES * (CONTEXTS + 1 + 2 * STEPS))
    for block, content in zip(sums.column("block").to_pylist(), sums.column("cells")):
        if block < 0:
            cells = np.frombuffer(content.as_buffer(), np.float64)
        else:
            table[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(content.as_buffer(), np.int16)
    edge = GATES * CONTEXTS
    met = cells[edge:edge + GATES]
    weights = np.where(met > 0, cells[:edge].reshape(CONTEXTS, GATES) / np.maximum(met, 1),
                       1 / CONTEXTS)
    outcomes = cells[edge + GATES:].reshape(GATES, STEPS, 2)
    middle = _squash((np.arange(STEPS) + 0.5) * (24 / STEPS) - 12)
    refined = (outcomes[..., 1] + 4 * middle) / (outcomes.sum(axis=2) + 4)
    return BitModel(table, weights.astype(np.float32),
                    np.clip(refined, 1e-6, 1 - 1e-6).astype(np.float32))
