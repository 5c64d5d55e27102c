"""Quality classifier without hand labels.

Simple heuristics each vote on a text: good, poor, or no opinion. Expectation
maximisation over the votes of all documents estimates how often each heuristic is
right, which gives every combination of votes a probability of being good. A
linear scorer over hashed byte sequences learns those probabilities, so it also
judges texts on which the heuristics are silent or divided.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerlake.llm.learning import Adam, pick_digests, sigmoid, text_digest
from payerlake.llm.ragged import slices, spans_hash, sums, words
from payerlake.plans.staging import Stager

BUCKETS = 1 << 12
LEVELS = 8  # steps in which the scorer sees each measure
BLOCK = 64  # texts whose shares are spread out at a time to fit the scorer

# Name, values below or above which a heuristic calls a text good or poor. A measure
# between the two bounds is no vote.
HEURISTICS = {
    "symbols": (0.03, 0.08),  # share of visible bytes that are neither letters, digits nor sentence marks
    "capitals": (0.15, 0.40),  # share of letters in upper case
    "repeats": (0.03, 0.12),  # share of words equal to the word before
    "echoes": (0.06, 0.15),  # share of words equal to the one two before
    "long_words": (0.80, 0.93),  # share of words over three letters: prose needs short ones
    "digits": (0.08, 0.25),  # share of visible bytes
    "unbroken": (0.97, 0.995),  # share of words not followed by a sentence mark
    "lone_words": (0.30, 0.60),  # share of words between separators of two or more bytes
}
SELDOM_POOR = np.array([0.001, 0.049, 0.95])

_code = np.arange(256)
_upper, _lower = (_code >= 65) & (_code <= 90), (_code >= 97) & (_code <= 122)
_digit, _high = (_code >= 48) & (_code <= 57), _code >= 128
_mark = np.isin(_code, list(b".,;:?!'\"()-"))
_symbol = (_code > 32) & ~(_upper | _lower | _digit | _high | _mark)
_end = np.isin(_code, list(b".?!"))


def measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text with the value of every heuristic's measure, 0 for an empty text.

    Shares are taken as if the text had ten more words without fault, so a few odd
    words don't condemn a short text.
    """
    starts, ends, firsts = words(data, offsets)
    after = np.append(data, 0)[ends]
    hashes = spans_hash(data, starts, ends)
    inside = np.ones(len(starts), bool)
    inside[firsts[:-1][np.diff(firsts) > 0]] = False
    same = np.append(False, hashes[1:] == hashes[:-1])[: len(starts)] & inside
    echo = np.append([False, False], hashes[2:] == hashes[:-2])[: len(starts)] & inside & np.append(False, inside)[: len(starts)]
    gap = np.append(starts[1:], len(data))[: len(starts)] - ends
    gap_before = np.append(0, gap)[: len(starts)]
    visible = sums(data > 32, offsets) + 50
    letters = sums((_upper | _lower)[data], offsets) + 50
    count = np.diff(firsts) + 10
    shares = [
        sums(_symbol[data], offsets) / visible,
        sums(_upper[data], offsets) / letters,
        sums(same, firsts) / count,
        sums(echo, firsts) / count,
        sums(ends - starts > 3, firsts) / count,
        sums(_digit[data], offsets) / visible,
        sums(~_end[after], firsts) / count,
        sums((gap > 1) & (gap_before > 1) & inside, firsts) / count,
    ]
    return np.stack(shares, 1)


def votes(values: np.ndarray) -> np.ndarray:
    """Each row's votes as one number in base three: 0 poor, 1 no opinion, 2 good."""
    good, poor = np.array(list(HEURISTICS.values())).T
    vote = np.where(values <= good, 2, np.where(values < poor, 1, 0))
    return vote @ 3 ** np.arange(len(HEURISTICS))


def chance_of_good(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text with each vote pattern is good, by expectation maximisation.

    Heuristics are taken as independent given the text's quality. The start says only
    that a poor vote speaks against a text, and a prior that counts as much as all
    texts says that a heuristic seldom calls a good text poor.
    """
    vote = patterns[:, None] // 3 ** np.arange(len(HEURISTICS)) % 3
    chosen = vote[:, :, None] == np.arange(3)
    good = np.where((vote == 0).any(1), 0.1, 0.9)
    for _ in range(rounds):
        sides = []
        for side, prior in ((good, SELDOM_POOR * counts.sum()), (1 - good, np.full(3, 0.1))):
            weight = side * counts
            share = (np.einsum("p,phv->hv", weight, chosen) + prior) / (weight.sum() + prior.sum())
            sides.append(np.log(weight.sum() + 1) + np.log((chosen * share).sum(2)).sum(1))
        good = sigmoid(sides[0] - sides[1])
    return good


class Scorer(NamedTuple):
    grams: np.ndarray  # weight of each hashed four-byte sequence
    levels: np.ndarray  # weight of each step of each measure
    constant: float


def hashed_grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes that start at each place."""
    wide = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    joined = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    return (joined * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64)


def level_numbers(values: np.ndarray) -> np.ndarray:
    """The step that each measure falls in: even steps of its square root, numbered over all measures."""
    step = np.minimum(np.sqrt(values) * LEVELS, LEVELS - 1).astype(np.int64)
    return step + LEVELS * np.arange(values.shape[1])


def score_texts(scorer: Scorer, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    grams = sums(scorer.grams[hashed_grams(data)], offsets) / np.maximum(np.diff(offsets), 1)
    return sigmoid(grams + scorer.levels[level_numbers(measures(data, offsets))].sum(1) + scorer.constant)


@F.arrow_udf(T.BinaryType())
def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """What the scorer sees of each whole text: the share of every bucket of sequences, then the step of every measure."""
    for texts in batches:
        found = []
        for data, offsets in slices(texts):
            steps = level_numbers(measures(data, offsets))
            for k, (first, last) in enumerate(zip(offsets, offsets[1:])):
                # The last sequences of a text reach into the next one, as they do when texts are scored.
                grams = hashed_grams(data[first : last + 3])[: last - first]
                share = np.bincount(grams, minlength=BUCKETS) / max(last - first, 1)
                found.append(np.append(share, steps[k]).astype(np.float16).tobytes())
        yield pa.array(found, pa.binary())


def fit_scorer(found: Iterable[tuple[bytes, float, float]], texts: int, steps: int = 300) -> Scorer:
    """Logistic regression on probabilities instead of labels.

    ``found`` gives the ``features``, the probability and the weight of so many ``texts``, one by one.
    Most shares are 0, so only the others are kept, and spread out for a block of texts at a time.
    """
    kept: list[tuple[np.ndarray, np.ndarray]] = []
    levels = np.zeros((texts, LEVELS * len(HEURISTICS)), np.float32)
    good, weight = np.zeros(texts), np.zeros(texts)
    for k, (row, good[k], weight[k]) in enumerate(found):
        values = np.frombuffer(row, np.float16)
        levels[k, values[BUCKETS:].astype(int)] = 1
        own = np.flatnonzero(values[:BUCKETS])
        kept.append(((own + k % BLOCK * BUCKETS).astype(np.uint32), values[own]))
    blocks = [tuple(map(np.concatenate, zip(*kept[k : k + BLOCK]))) for k in range(0, texts, BLOCK)]
    del kept
    grams = np.zeros((BLOCK, BUCKETS), np.float32)
    w = {"grams": np.zeros(BUCKETS, np.float32), "levels": np.zeros(levels.shape[1], np.float32), "constant": np.zeros(1, np.float32)}
    adam = Adam(w, 0.05)
    share = (weight / weight.sum()).astype(np.float32)
    for _ in range(steps):
        error, to_grams = levels @ w["levels"] + w["constant"], 1e-7 * w["grams"]
        for k, (places, values) in enumerate(blocks):
            at = slice(k * BLOCK, min((k + 1) * BLOCK, texts))
            grams.reshape(-1)[places] = values
            spread = grams[: at.stop - at.start]
            error[at] = (sigmoid(spread @ w["grams"] + error[at]) - good[at]).astype(np.float32) * share[at]
            to_grams += error[at] @ spread
            grams.reshape(-1)[places] = 0
        adam.step({"grams": to_grams, "levels": error @ levels + 1e-5 * w["levels"], "constant": error.sum(keepdims=True)})
    return Scorer(w["grams"], w["levels"], float(w["constant"][0]))


@F.arrow_udf(T.IntegerType())
def vote_pattern(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """All heuristics' votes on each whole text."""
    for texts in batches:
        yield pa.array(np.concatenate([np.zeros(0, np.int64), *(votes(measures(*part)) for part in slices(texts))]), pa.int32())


def learn_quality(docs: DataFrame, text: str = "text", most_texts: int = 6000) -> Scorer:
    """Estimate the heuristics' accuracies on all documents, then fit the scorer to a bounded sample.

    The sample has about ``most_texts`` different texts: all texts of rare combinations of
    votes and equally many of each other combination. Only features of bounded size, taken
    from whole texts, leave the tasks. Null and empty texts are left out; without any text
    the scorer has no opinion.

    Votes are written once, with a hash in place of the text. A plan that asked for votes again
    beside the features would keep several Python workers for each task. Features are written
    too, so that the driver reads them part by part and never holds them all beside its matrix.
    """
    stage = Stager(docs.sparkSession)
    texts = docs.select(text).where(F.length(text) > 0).withColumn("digest", text_digest(text))
    voted = stage("votes", texts.select("digest", vote_pattern(text).alias("pattern")))
    counts = voted.groupBy("pattern").count().toPandas().sort_values("pattern")
    if counts.empty:
        stage.discard()
        return Scorer(np.zeros(BUCKETS, np.float32), np.zeros(LEVELS * len(HEURISTICS), np.float32), 0.0)
    patterns, n = counts["pattern"].to_numpy(), counts["count"].to_numpy()
    good = dict(zip(patterns, chance_of_good(patterns, n)))
    per_pattern = max(1, bisect_right(range(1, most_texts + 1), most_texts, key=lambda most: np.minimum(n, most).sum()))
    picked = texts.join(F.broadcast(pick_digests(voted, "pattern", "digest", per_pattern)), "digest")
    sample = stage("features", picked.select("digest", features(text).alias("passage"), "pattern", "stands_for").distinct())
    rows = sample.select("passage", "pattern", "stands_for").orderBy("passage", "pattern", "stands_for").toLocalIterator()
    scorer = fit_scorer(((row, good[pattern], weight) for row, pattern, weight in rows), sample.count())
    stage.discard()
    return scorer


def quality(spark: SparkSession, text: str | Column, scorer: Scorer) -> Column:
    """Probability that each whole text is of good quality; null counts as empty."""
    shared = spark.sparkContext.broadcast(tuple(scorer))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Scorer(*shared.value)
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0), *(score_texts(own, *part) for part in slices(texts))]))

    return F.when(F.length(text) > 0, score(text)).otherwise(0.0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document and whether to keep it; empty and null texts get 0 and go."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scored = docs.select("doc_id", quality(spark, "text", learn_quality(docs)).alias("score"))
    return scored.withColumn("keep", F.col("score") >= 0.5)
