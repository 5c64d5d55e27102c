"""Language identification with a convolutional network over bytes.

Every lower-cased text is cut into fixed-length windows of bytes. Filters of
several widths slide over the embedded bytes, each keeps its strongest response in
the window, and a softmax layer gives the languages' probabilities; a document gets
the mean over its windows, weighted by their length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.learning import Adam, Weights, pick_texts, remainder, softmax, within
from payerlake.llm.ragged import runs, slices, sums

WINDOW = 256
WIDTHS = 2, 3, 4
FILTERS = 12
BYTE_SIZE = 6
SLICE = 1 << 18
UNKNOWN = "und"


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of all texts as rows of bytes (0 past the end), their lengths, and each text's first window."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    start = np.repeat(offsets[:-1], counts) + WINDOW * runs(counts)
    lengths = np.minimum(WINDOW, np.repeat(offsets[1:], counts) - start)
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)])
    rows = padded[start[:, None] + np.arange(WINDOW)]
    rows[np.arange(WINDOW) >= lengths[:, None]] = 0
    return rows, lengths, np.concatenate([[0], np.cumsum(counts)])


def filter_bank(weights: Weights) -> np.ndarray:
    """The filters of all widths in one matrix; the narrower ones have zeros at their end."""
    width = max(WIDTHS)
    return np.concatenate([np.pad(weights[f"filter_{w}"], ((0, (width - w) * BYTE_SIZE), (0, 0))) for w in WIDTHS], 1)


def responses(weights: Weights, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedded spans at every position, and every filter's response to them."""
    width = max(WIDTHS)
    embedded = weights["bytes"][rows]
    spans = np.concatenate([embedded[:, k : rows.shape[1] - width + 1 + k] for k in range(width)], 2)
    return spans, spans @ filter_bank(weights)


def probabilities(weights: Weights, rows: np.ndarray) -> np.ndarray:
    strongest = responses(weights, rows)[1].max(1) + weights["filter_bias"]
    return softmax(np.maximum(strongest, 0) @ weights["out"] + weights["out_bias"])


def train(sample: list[tuple[str, str]], steps: int = 600, batch: int = 64, seed: int = 3) -> tuple[Weights, list[str]]:
    """Fit the network to (text, language) rows; windows are drawn evenly over languages."""
    random = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in sample})
    texts = [[np.frombuffer(t.encode(), np.uint8) for t, lang in sample if lang == name] for name in languages]
    n = FILTERS * len(WIDTHS)
    weights = {"bytes": random.normal(0, 0.5, (256, BYTE_SIZE)), "filter_bias": np.zeros(n), "out": random.normal(0, 0.1, (n, len(languages))), "out_bias": np.zeros(len(languages))}
    weights |= {f"filter_{w}": random.normal(0, 0.3, (w * BYTE_SIZE, FILTERS)) for w in WIDTHS}
    weights = {k: w.astype(np.float32) for k, w in weights.items()}
    adam = Adam(weights)
    for step in range(steps):
        labels = random.integers(len(languages), size=batch)
        rows = np.zeros((batch, WINDOW), np.uint8)
        for row, label in zip(rows, labels):
            text = texts[label][random.integers(len(texts[label]))]
            start = random.integers(max(1, len(text) - WINDOW // 4))
            # Short pieces too, as documents and last windows can be short.
            piece = text[start : start + (WINDOW if random.random() < 0.6 else random.integers(8, WINDOW))]
            row[: len(piece)] = piece
        spans, found = responses(weights, rows)
        best = found.argmax(1)
        pooled = np.take_along_axis(found, best[:, None], 1)[:, 0] + weights["filter_bias"]
        active = np.maximum(pooled, 0)
        error = (softmax(active @ weights["out"] + weights["out_bias"]) - np.eye(len(languages))[labels]) / batch
        back = (error @ weights["out"].T) * (pooled > 0)
        chosen = spans[np.arange(batch)[:, None], best]
        gradients = {"out": active.T @ error, "out_bias": error.sum(0), "filter_bias": back.sum(0), "bytes": np.zeros_like(weights["bytes"])}
        bank = np.einsum("bf,bfd->df", back, chosen)
        for k, w in enumerate(WIDTHS):
            gradients[f"filter_{w}"] = bank[: w * BYTE_SIZE, k * FILTERS : (k + 1) * FILTERS]
        to_bytes = (back[:, :, None] * filter_bank(weights).T).reshape(batch, n, max(WIDTHS), BYTE_SIZE)
        where = rows[np.arange(batch)[:, None, None], best[:, :, None] + np.arange(max(WIDTHS))]
        np.add.at(gradients["bytes"], where, to_bytes)
        adam.step(gradients, 0.01 * (1 - step / steps) + 1e-4)
    return weights, languages


def language(text: str | Column, weights: Weights, languages: list[str]) -> Column:
    """Struct of ``lang`` and ``score`` for whole lower-cased texts."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chances = [np.zeros((0, len(languages)))]
            for data, offsets in slices(texts, SLICE):
                rows, lengths, firsts = windows(data, offsets)
                parts = [probabilities(weights, rows[k : k + 128]) for k in range(0, len(rows), 128)]
                weighted = np.concatenate([np.zeros((0, len(languages))), *parts]) * lengths[:, None]
                chances.append(np.stack([sums(c, firsts) for c in weighted.T], 1) / np.maximum(np.diff(offsets), 1)[:, None])
            chance = np.concatenate(chances)
            best = chance.argmax(1)
            names = pa.array(languages).take(pa.array(best))
            yield pa.StructArray.from_arrays([names, pa.array(np.minimum(chance.max(1, initial=0), 1.0))], ["lang", "score"])

    return predict(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 1500, most_chars: int = 2_000_000) -> DataFrame:
    """One row per document: id, ``lang_pred`` and ``score``, the chance of that language.

    The network learns from ``labelled``, of which about ``per_language`` different whole texts of
    each language, with ``most_chars`` characters at most, are used, and then reads every whole
    text of ``docs``. A null text, or one without a letter, gets ``und`` with score 1; so does
    every text, with score 0, when there is nothing to learn from. Repeated rows get equal
    results.
    """
    picked = pick_texts(labelled.where(F.length(text) > 0), lang, text, F.lower(text), per_language)
    sample = sorted(map(tuple, within(picked.select("passage", lang), lang, "passage", most_chars).collect()))
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if not sample:
        return docs.select(id_column, F.lit(UNKNOWN).alias("lang_pred"), F.when(has_letter, 0.0).otherwise(1.0).alias("score"))
    found = docs.select(F.col(id_column), has_letter.alias("has_letter"), language(F.lower(text), *train(sample)).alias("found"))
    return found.select(
        id_column,
        F.when(F.col("has_letter"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("has_letter"), F.col("found.score")).otherwise(1.0).alias("score"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents; a quarter of them, chosen by id, takes no part in learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, docs.where(remainder("doc_id", 4) != 2))
    return found.select("doc_id", F.coalesce(remainder("doc_id", 4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")
