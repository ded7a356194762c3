"""Mix documents to target weights per domain, with soft membership.

A classifier learned from a labelled table gives every document a probability
for each domain. A document then counts towards all domains in proportion, and
gets a rate: how often it should be drawn per epoch (0 leaves it out, 2 takes it
twice). Rates are the non-negative least-squares fit of expected domain tokens
to the targets that starts from rate 1 for all.

The classifier is logistic regression over hashed words and word endings. It is
fitted on at most ``LABELLED_ROWS`` labelled documents, those whose ids have the
smallest hashes. Rates come from projected gradient steps: each step sums the
expected tokens of all documents in one distributed pass, scales the remaining
error by the domains' overlap, and moves every rate, never below 0.

Defined results: texts without words belong to all domains as the labels do and
weigh nothing; labels without a document or with a NULL domain are ignored;
without any labels memberships equal the targets, and so all rates stay 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.kernels import chunks, lower_ascii, rolling, span_hash, words
from tidewell.llm.storage import stored

LABELLED_ROWS = 6_000
BUCKETS = 1 << 16
STEPS = 25
TOLERANCE = 1e-6
_U = np.uint64


@dataclass(frozen=True)
class DomainModel:
    domains: tuple[str, ...]
    weights: np.ndarray  # bucket x domain
    prior: np.ndarray


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and word endings, and where each text begins (in words)."""
    low = lower_ascii(data)
    starts, ends, first = words(low, offsets)
    sums = rolling(low)
    whole = span_hash(sums, starts, ends) >> _U(49)
    ending = span_hash(sums, np.maximum(starts, ends - 2), ends) >> _U(49)
    return np.stack([whole, ending + _U(BUCKETS // 2)]).astype(np.int64), first


def _labelled_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for _, _, data, offsets in chunks(batch.column("text")):
            found, first = features(data, offsets)
            packed += [found[:, a:b].astype(np.int32).tobytes()
                       for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(packed, pa.binary())],
                                         names=["domain", "features"])


def fit_domains(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS,
                ) -> DomainModel | None:
    """Learn from ``labels`` (``doc_id``, ``domain``); None if they name no document."""
    order = F.xxhash64("doc_id")
    chosen = (labels.where(F.col("domain").isNotNull()).select("doc_id", "domain")
              .orderBy(order, "doc_id", "domain").limit(rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("domain", "text")
              .mapInArrow(_labelled_features, "domain string, features binary").collect())
    sample = sorted(r for r in sample if r["features"])
    if not sample:
        return None
    domains = tuple(sorted({r["domain"] for r in sample}))
    found = [np.frombuffer(r["features"], np.int32) for r in sample]
    size = np.array([len(f) for f in found])
    at, owner = np.concatenate(found), np.repeat(np.arange(len(found)), size)
    value = (1 / np.sqrt(size))[owner]
    truth = np.eye(len(domains))[[domains.index(r["domain"]) for r in sample]]
    weights, speed = np.zeros((BUCKETS, len(domains))), np.full((BUCKETS, len(domains)), 1e-6)
    prior = truth.mean(axis=0)
    for _ in range(60):  # full-batch steps, scaled per weight by past gradients
        logits = np.stack([np.bincount(owner, w[at] * value) for w in weights.T], axis=1)
        error = truth - _softmax(logits + np.log(prior))
        step = np.stack([np.bincount(at, e[owner] * value, minlength=BUCKETS)
                         for e in error.T], axis=1) - 1e-3 * weights
        speed += step ** 2
        weights += 0.5 * step / np.sqrt(speed)
    return DomainModel(domains, weights.astype(np.float32), prior)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def memberships(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id``, ``n_tokens`` (words) and ``shares``: the probability of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, prior = shared.value.weights, shared.value.prior
        for batch in batches:
            for top, bottom, data, offsets in chunks(batch.column("text")):
                found, first = features(data, offsets)
                size = np.diff(first)
                doc = np.repeat(np.arange(bottom - top), size)
                logits = np.stack([np.bincount(doc, w[found[0]] + w[found[1]],
                                               minlength=bottom - top)
                                   for w in weights.T], axis=1)
                chance = _softmax(logits / np.sqrt(np.maximum(2 * size, 1))[:, None]
                                  + np.log(prior))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(top, bottom - top), pa.array(size),
                     pa.ListArray.from_arrays(
                         np.arange(bottom - top + 1, dtype=np.int32) * len(prior),
                         pa.array(chance.ravel()))], names=["doc_id", "n_tokens", "shares"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {kind}, n_tokens long, shares array<double>")


def fit_rates(members: DataFrame, targets: list[float]) -> Column:
    """The rate of each row of ``members``, as an expression over ``shares``.

    ``targets`` are the domains' wanted parts of all tokens. Every step appends
    one move to the expression, so no step has to store a rate per document.
    """
    count = len(targets)
    share = [F.element_at("shares", k + 1) for k in range(count)]
    rate = F.lit(1.0)
    wanted, best = None, (float("inf"), rate)
    for _ in range(STEPS):
        weight = F.col("n_tokens") * rate
        active = F.when(rate > 0, F.col("n_tokens")).otherwise(0)
        sums = members.agg(
            F.sum("n_tokens"), *[F.sum(weight * s) for s in share],
            *[F.sum(active * a * b) for i, a in enumerate(share) for b in share[:i + 1]]).first()
        if not sums[0]:
            return F.lit(1.0)
        wanted = np.array(targets) * sums[0]
        error = np.array(sums[1:count + 1]) - wanted
        distance = float(np.linalg.norm(error) / sums[0])
        if distance < best[0]:
            best = (distance, rate)
        if distance < TOLERANCE or distance > 10 * best[0]:
            break
        overlap = np.zeros((count, count))
        overlap[np.tril_indices(count)] = sums[count + 1:]
        overlap = np.tril(overlap) + np.tril(overlap, -1).T
        move = np.linalg.pinv(overlap, rcond=1e-9) @ error
        rate = F.greatest(F.lit(0.0), rate - sum(
            (s * float(m) for s, m in zip(share, move)), F.lit(0.0)))
    return best[1]


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """One row per document: ``n_tokens``, ``membership`` per domain and ``rate``.

    ``targets`` maps domains to weights, scaled to sum to 1; domains without a
    target get 0, and targets without a labelled domain are left out.
    """
    model = fit_domains(docs, labels)
    if model is None:
        names, weights = tuple(sorted(targets)), np.array([targets[d] for d in sorted(targets)])
        model = DomainModel(names, np.zeros((BUCKETS, len(names)), np.float32),
                            weights / weights.sum())
    members = stored(memberships(docs, model), "memberships")
    weights = np.array([float(targets.get(d, 0)) for d in model.domains])
    if not weights.sum():
        raise ValueError(f"no target for any of the domains {model.domains}")
    rate = fit_rates(members, (weights / weights.sum()).tolist())
    names = F.array(*[F.lit(d) for d in model.domains])
    return members.select("doc_id", "n_tokens",
                          F.map_from_arrays(names, "shares").alias("membership"),
                          F.round(rate, 6).alias("rate"))
