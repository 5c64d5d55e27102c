"""Toxicity scores from a bidirectional gated recurrent network.

A word enters the network with what the labelled documents say of it: the evidence
of the word itself and that of its character triples, which also covers misspelt
and unseen words. The network reads overlapping windows of words in both
directions and pools its states by attention. A document is judged by its most
toxic window, since one passage can make a long text toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.learning import Adam, Weights, pick_rows, remainder, sigmoid, within
from payerlake.llm.ragged import IS_WORD, runs, slices, spans_hash, words

WINDOW = 24
STRIDE = 12
STATES = 8
INPUTS = 4
WORD_BUCKETS = 1 << 18
TRIPLE_BUCKETS = 1 << 16
QUIET = -12.0  # logit of a text without words


class Evidence(NamedTuple):
    """Log-odds of toxicity for hashed words and hashed character triples."""

    words: np.ndarray
    triples: np.ndarray


class Model(NamedTuple):
    evidence: Evidence
    weights: Weights
    scale: tuple[float, float, float]  # factors of the highest logit and of log(windows), and a constant


def hashed(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, ends and buckets, each text's first word, and the bucket of the triple around each byte."""
    starts, ends, firsts = words(data, offsets)
    word = (spans_hash(data, starts, ends) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    around = np.concatenate([[0], np.where(IS_WORD[data], data, 0), [0]]).astype(np.uint32)
    triple = (around[:-2] * np.uint32(0x9E3779B1) ^ around[1:-1] * np.uint32(0x85EBCA77) ^ around[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    return starts, ends, word, firsts, triple.astype(np.int64)


def inputs(evidence: Evidence, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The network's input for every word of a run of texts, and each text's first word."""
    starts, ends, word, firsts, triple = hashed(data, offsets)
    x = np.zeros((len(starts) + 1, INPUTS), np.float32)  # the last row pads windows
    if len(starts):
        values = np.append(evidence.triples[triple], np.float32(0))
        bounds = np.stack([starts, ends], 1).ravel()
        x[:-1, 0] = evidence.words[word]
        x[:-1, 1] = np.add.reduceat(values, bounds)[::2] / (ends - starts)
        x[:-1, 2] = np.maximum.reduceat(values, bounds)[::2]
        x[:-1, 3] = 1
    return x, firsts


def windows(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every overlapping window beside the end of its text, and windows per text."""
    sizes = np.diff(firsts)
    counts = np.where(sizes > 0, np.maximum(-(-(sizes - WINDOW) // STRIDE), 0) + 1, 0)
    return np.stack([np.repeat(firsts[:-1], counts) + STRIDE * runs(counts), np.repeat(firsts[1:], counts)], 1), counts


def window_inputs(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The inputs of windows (windows, words, inputs); the last row of ``x`` pads them past a text's end."""
    word = at[:, :1] + np.arange(WINDOW)
    return x[np.where(word < at[:, 1:], word, len(x) - 1)]


def new_weights(random: np.random.Generator) -> Weights:
    shapes = {"x": (2, INPUTS, 3 * STATES), "h": (2, STATES, 3 * STATES), "bias": (2, 1, 3 * STATES), "attention": (2, STATES), "out": (2, STATES), "out_bias": (1,)}
    return {k: random.normal(0, 0.3 if k in "xh" else 0.1, s).astype(np.float32) for k, s in shapes.items()}


def forward(w: Weights, x: np.ndarray, keep: list | None = None) -> np.ndarray:
    """Logit of each window of x (windows, words, inputs); ``keep`` collects what training needs."""
    n, steps, _ = x.shape
    both = np.stack([x, x[:, ::-1]]).transpose(2, 0, 1, 3)  # word, direction, window, input
    gates_in = both @ w["x"] + w["bias"]
    h = np.zeros((2, n, STATES), np.float32)
    states = np.empty((steps, 2, n, STATES), np.float32)
    for t in range(steps):
        from_h = h @ w["h"]
        gates = 1 / (1 + np.exp(-(gates_in[t, ..., : 2 * STATES] + from_h[..., : 2 * STATES])))
        update, reset = gates[..., :STATES], gates[..., STATES:]
        candidate = np.tanh(gates_in[t, ..., 2 * STATES :] + reset * from_h[..., 2 * STATES :])
        if keep is not None:
            keep.append((h, update, reset, candidate, from_h[..., 2 * STATES :]))
        h = candidate + update * (h - candidate)
        states[t] = h
    # Both directions' states of a word stand at the same place.
    states[:, 1] = states[::-1, 1].copy()
    scores = np.einsum("tdns,ds->nt", states, w["attention"])
    scores = np.where(x[..., 3] > 0, scores, -1e9)
    share = np.exp(scores - scores.max(1, keepdims=True))
    share /= share.sum(1, keepdims=True)
    pooled = np.einsum("nt,tdns->dns", share, states)
    if keep is not None:
        keep.append((both, states, share, pooled))
    return np.einsum("dns,ds->n", pooled, w["out"]) + w["out_bias"]


def backward(w: Weights, keep: list, error: np.ndarray) -> Weights:
    """Gradients of all weights, from the gradient of each window's logit."""
    both, states, share, pooled = keep.pop()
    g = {k: np.zeros_like(v) for k, v in w.items()}
    g["out"], g["out_bias"] = np.einsum("n,dns->ds", error, pooled), error.sum(keepdims=True)
    to_pooled = error[None, :, None] * w["out"][:, None]
    to_share = np.einsum("dns,tdns->nt", to_pooled, states)
    to_scores = share * (to_share - (share * to_share).sum(1, keepdims=True))
    g["attention"] = np.einsum("nt,tdns->ds", to_scores, states)
    to_states = share.T[:, None, :, None] * to_pooled + to_scores.T[:, None, :, None] * w["attention"][None, :, None]
    to_states[:, 1] = to_states[::-1, 1].copy()
    carried = np.zeros_like(to_states[0])
    for t in reversed(range(len(keep))):
        h, update, reset, candidate, from_h = keep[t]
        to_h = to_states[t] + carried
        to_candidate = to_h * (1 - update) * (1 - candidate**2)
        to_update = to_h * (h - candidate) * update * (1 - update)
        to_reset = to_candidate * from_h * reset * (1 - reset)
        to_gates = np.concatenate([to_update, to_reset, to_candidate], 2)
        to_from_h = np.concatenate([to_update, to_reset, to_candidate * reset], 2)
        g["x"] += both[t].transpose(0, 2, 1) @ to_gates
        g["bias"] += to_gates.sum(1, keepdims=True)
        g["h"] += h.transpose(0, 2, 1) @ to_from_h
        carried = to_h * update + to_from_h @ w["h"].transpose(0, 2, 1)
    return g


def gather_evidence(texts: pa.Array, toxic: np.ndarray) -> Evidence:
    """How much more often toxic texts have a word or triple than others, less for rare ones."""
    counts = [np.zeros((2, size)) for size in (WORD_BUCKETS, TRIPLE_BUCKETS)]
    first = 0
    for data, offsets in slices(texts):
        _, _, word, firsts, triple = hashed(data, offsets)
        label = toxic[first : first + len(offsets) - 1]
        first += len(label)
        for total, buckets, bounds in zip(counts, (word, triple), (firsts, offsets)):
            for text, kind in enumerate(label):
                total[kind, np.unique(buckets[bounds[text] : bounds[text + 1]])] += 1
    found = []
    for with_other, with_toxic in counts:
        odds = np.log((with_toxic + 0.5) / (toxic.sum() + 1)) - np.log((with_other + 0.5) / ((1 - toxic).sum() + 1))
        seen = with_toxic + with_other
        found.append((odds * seen / (seen + 4)).astype(np.float32))
    return Evidence(*found)


def top_windows(logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Number of the highest window of each text that has one."""
    doc = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((logits, doc))
    return order[np.cumsum(counts[counts > 0]) - 1]


def chunked(value: Callable[[np.ndarray], np.ndarray], x: np.ndarray, at: np.ndarray, rows: int = 2048) -> np.ndarray:
    """``value`` of every window, from the inputs of a few windows at a time."""
    return np.concatenate([np.zeros(0, np.float32), *(value(window_inputs(x, at[k : k + rows])) for k in range(0, len(at), rows))])


def train(texts: pa.Array, toxic: np.ndarray, stands_for: np.ndarray, steps: int = 400, batch: int = 128, seed: int = 5) -> Model:
    """Fit evidence, network and scale to labelled texts.

    Labels are for texts, not windows. A toxic text is shown by its most suspicious
    window, first by its words' evidence and then by the network itself; clean texts
    are shown by theirs and by any others. Each half of the texts is read with the
    evidence of the other half, or rare words would seem to tell more than they do.

    Inputs are kept once for each word. Windows overlap, so theirs are put together when needed.
    """
    random = np.random.default_rng(seed)
    half = random.permutation(len(texts)) % 2
    x = np.zeros((sum(len(words(*part)[0]) for part in slices(texts)) + 1, INPUTS), np.float32)
    at, counts, label, weight, filled = [], [], [], [], 0
    for k in (0, 1):
        mine, others = np.flatnonzero(half == k), np.flatnonzero(half != k)
        evidence = gather_evidence(texts.take(pa.array(others)), toxic[others])
        for part in slices(texts.take(pa.array(mine))):
            values, firsts = inputs(evidence, *part)
            places, n = windows(firsts + filled)
            x[filled : filled + firsts[-1]] = values[:-1]
            filled += firsts[-1]
            at.append(places)
            counts.append(n)
        label.append(toxic[mine])
        weight.append(stands_for[mine])
    at, counts, label, weight = map(np.concatenate, (at, counts, label, weight))
    window_label = np.repeat(label, counts)
    clean = np.flatnonzero(window_label == 0)
    w = new_weights(random)
    adam = Adam(w)
    shown = top_windows(chunked(lambda seen: seen[..., 0].max(1), x, at), counts)
    for step in range(steps):
        if step in (steps // 3, 2 * steps // 3):
            shown = top_windows(chunked(partial(forward, w), x, at), counts)
        if step % (steps // 3) == 0:
            groups = [g for g in (shown[window_label[shown] == 1], shown[window_label[shown] == 0], clean) if len(g)]
        rows = np.concatenate([random.choice(g, batch // len(groups)) for g in groups])
        keep: list = []
        logits = forward(w, window_inputs(x, at[rows]), keep)
        adam.step(backward(w, keep, ((sigmoid(logits) - window_label[rows]) / len(rows)).astype(np.float32)), 0.02 * (1 - step / steps) + 1e-3)

    logits = chunked(partial(forward, w), x, at)
    has = counts > 0
    features = np.stack([logits[top_windows(logits, counts)], np.log(counts[has]), np.ones(has.sum())], 1)
    scale = {"scale": np.array([1.0, 0.0, 0.0])}
    fit = Adam(scale, 0.05)
    for _ in range(600):
        error = (sigmoid(features @ scale["scale"]) - label[has]) * weight[has]
        fit.step({"scale": features.T @ error / weight[has].sum()})
    return Model(gather_evidence(texts, toxic), w, tuple(scale["scale"].tolist()))


def score_texts(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    x, firsts = inputs(model.evidence, data, offsets)
    at, counts = windows(firsts)
    highest, many = np.full(len(counts), QUIET), np.zeros(len(counts))
    if len(at):
        has = counts > 0
        highest[has] = np.maximum.reduceat(chunked(partial(forward, model.weights), x, at), (np.cumsum(counts) - counts)[has])
        many[has] = np.log(counts[has])
    return sigmoid(model.scale[0] * highest + model.scale[1] * many + model.scale[2])


def toxicity(spark: SparkSession, text: str | Column, model: Model) -> Column:
    """Score from 0 to 1 of every whole lower-cased text; null counts as empty."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        evidence, *rest = shared.value
        own = Model(Evidence(*evidence), *rest)
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(score_texts(own, *part) for part in slices(texts))]))

    return score(text)


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = 2500, most_chars: int = 12_000_000) -> Model:
    """Train on whole labelled documents, about ``per_class`` and ``most_chars`` characters of each class at most.

    Only the picked ids, whose number is bounded, are sent to the tasks that read texts.
    Null and empty texts are left out; a repeated row counts as often as it occurs.
    Without documents of both classes every text gets a score near 0.
    """
    picked = pick_rows(labels.select(id_column, label).where(F.col(label).isin(0, 1)), label, id_column, per_class)
    found = docs.select(id_column, F.lower(text).alias("text")).join(F.broadcast(picked), id_column).where(F.length("text") > 0)
    sample = within(found.select("text", F.col(label).cast("bigint").alias("toxic"), "stands_for"), "toxic", "text", most_chars)
    texts, toxic, stands_for = (c.combine_chunks() for c in sample.toArrow().sort_by([(c, "ascending") for c in sample.columns]).columns)
    if len(toxic.unique()) < 2:
        nothing = Evidence(np.zeros(WORD_BUCKETS, np.float32), np.zeros(TRIPLE_BUCKETS, np.float32))
        return Model(nothing, new_weights(np.random.default_rng(0)), (0.0, 0.0, QUIET))
    return train(texts, toxic.to_numpy(), stands_for.to_numpy())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, chosen by id, takes no part in learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(remainder("doc_id", 5) != 0)
    score = toxicity(spark, F.lower("text"), learn_toxicity(docs, labels))
    scored = docs.select("doc_id", F.coalesce(remainder("doc_id", 5) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
