"""What the classifiers share: bounded training samples and gradient steps in numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]


def remainder(key: str, divisor: int) -> Column:
    """crc32 of a key written as text, modulo ``divisor``: a split that no rerun changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def pick_rows(rows: DataFrame, label: str, key: str, per_class: int, seed: int = 7) -> DataFrame:
    """About ``per_class`` rows of each class, and ``stands_for``, the number of rows that each represents.

    Rows are picked by a hash of ``key``, the same ones on every run, and their
    number is bounded whatever the table holds. Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows.withColumn("stands_for", F.lit(1.0))
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, max(1.0, n / per_class))))[F.col(label)]
    return rows.withColumn("stands_for", share).where(F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) * share < float(1 << 30))


def text_digest(text: str, seed: int = 7) -> Column:
    """The hash by which texts are told apart and picked."""
    return F.xxhash64(F.lit(seed), text)


def pick_digests(rows: DataFrame, label: str, digest: str, per_class: int) -> DataFrame:
    """About ``per_class`` different texts of each class, by ``digest``, with the class and ``stands_for``.

    ``rows`` has one row per text with the text's ``text_digest``. Copies of a text count as
    one when texts are picked, so every class is represented and the number of rows is bounded
    however often a text is repeated. ``stands_for`` shares a class's rows among its picked
    texts by their number of copies. Rows without a label are left out.
    """
    copies = rows.where(F.col(label).isNotNull()).groupBy(label, digest).count()
    counts = copies.groupBy(label).agg(F.count("*"), F.sum("count")).collect()
    if not counts:
        return copies.select(digest, label, F.lit(1.0).alias("stands_for"))
    share = F.create_map(*(F.lit(x) for k, texts, _ in counts for x in (k, max(1.0, texts / per_class))))[F.col(label)]
    total = F.create_map(*(F.lit(x) for k, _, n in counts for x in (k, float(n))))[F.col(label)]
    picked = copies.where(F.pmod(digest, F.lit(1 << 30)) * share < float(1 << 30))
    return picked.select(digest, label, (total * F.col("count") / F.sum("count").over(Window.partitionBy(label))).alias("stands_for"))


def pick_texts(rows: DataFrame, label: str, text: str, passage: Column, per_class: int, seed: int = 7) -> DataFrame:
    """``passage`` of about ``per_class`` different texts of each class, the class, and ``stands_for``.

    Copies of a text count as one when texts are picked, so every class is represented
    and the number of rows is bounded however often a text is repeated. ``stands_for``
    shares a class's rows among its picked texts by their number of copies. ``passage``
    must depend on the text alone. Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull()).withColumn("_digest", F.xxhash64(F.lit(seed), text))
    counts = rows.groupBy(label, "_digest").count().groupBy(label).agg(F.count("*"), F.sum("count")).collect()
    if not counts:
        return rows.select(passage.alias("passage"), label, F.lit(1.0).alias("stands_for"))
    share = F.create_map(*(F.lit(x) for k, texts, _ in counts for x in (k, max(1.0, texts / per_class))))[F.col(label)]
    total = F.create_map(*(F.lit(x) for k, _, n in counts for x in (k, float(n))))[F.col(label)]
    picked = rows.where(F.pmod("_digest", F.lit(1 << 30)) * share < float(1 << 30))
    copies = picked.groupBy(label, "_digest", passage.alias("passage")).count()
    return copies.select("passage", label, (total * F.col("count") / F.sum("count").over(Window.partitionBy(label))).alias("stands_for"))


def within(rows: DataFrame, label: str, text: str, most_chars: int) -> DataFrame:
    """Rows of each class, in an order that their texts' hashes give, until they hold ``most_chars`` characters.

    Texts stay whole, and every class keeps one at least. Meant for samples: a class is sorted in one task.
    """
    before = Window.partitionBy(label).orderBy(F.xxhash64(text), text).rowsBetween(Window.unboundedPreceding, -1)
    held = rows.withColumn("_before", F.coalesce(F.sum(F.length(text)).over(before), F.lit(0)))
    return held.where(F.col("_before") < most_chars).drop("_before")


class Adam:
    """Adaptive gradient steps on a dictionary of arrays."""

    def __init__(self, weights: Weights, rate: float = 0.01):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, gradients: Weights, rate: float | None = None) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9**self.steps)
            square = self.square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= (rate or self.rate) * mean / (np.sqrt(square) + 1e-8)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
