"""Near-duplicate documents by BagMinHash signatures.

A document is the multiset of its five-word shingles. A shingle of weight w owns w
unit levels, and each level runs a Poisson process of points, every point falling
in one of the signature's slots at some time. The first point of a slot is its
value, so two documents agree in a slot with a probability equal to their weighted
Jaccard similarity. The levels are grouped in a hierarchy of intervals that double
in width, and points are drawn only up to the time by which the slots have filled,
so the work for a long text hardly exceeds one number per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerlake.llm.components import components
from payerlake.llm.ragged import mix, runs, slices, spans_hash, words
from payerlake.plans.staging import Stager

SHINGLE = 5
BANDS = 25
ROWS = 5
SLOTS = BANDS * ROWS
SLICE = 1 << 20
COUNTERS = 1 << 18
_FACTORS = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; a text of fewer than five words is one shingle."""
    starts, ends, firsts = words(data, offsets)
    hashes = np.append(spans_hash(data, starts, ends), np.uint64(0))
    counts = np.diff(firsts)
    spans = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), spans)
    first, end = firsts[:-1][doc] + runs(spans), firsts[1:][doc]
    total = np.zeros(len(doc), np.uint64)
    for k, factor in enumerate(_FACTORS):
        total += hashes[np.where(first + k < end, first + k, len(starts))] * factor
    return doc, mix(total)


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((mix(h) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """SLOTS values per text from the weighted elements of all texts; 0 for texts without any."""
    out = np.zeros((texts, SLOTS), np.uint64)
    total = np.bincount(doc, weight, texts)
    open_ = np.flatnonzero(total > 0)
    # A slot is still empty at this time with probability exp(-7) / SLOTS.
    until = np.divide(np.log(SLOTS) + 7, total, out=np.zeros(texts), where=total > 0)
    # Interval 0 is level 0; interval k > 0 holds the levels from 2**(k - 1) to 2**k - 1.
    depth = np.where(weight > 1, np.ceil(np.log2(weight)), 0).astype(np.int64) + 1
    interval = runs(depth)
    source = np.repeat(np.arange(len(doc)), depth)
    low = np.where(interval > 0, 1 << np.maximum(interval - 1, 0), 0)
    width = np.maximum(low, 1)
    doc, weight = doc[source], weight[source]
    seed = mix(element[source] + interval.astype(np.uint64) * _STEP)
    while len(open_):
        chosen = np.zeros(texts, bool)
        chosen[open_] = True
        at = np.flatnonzero(chosen[doc])
        time, state, points = np.zeros(len(at)), seed[at], []
        while len(at):
            state = state + _STEP
            time = time - np.log(_uniform(state)) / (SLOTS * width[at])
            inside = time <= until[doc[at]]
            at, time, state = at[inside], time[inside], state[inside]
            point = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
            # The point's level must be one that the element's weight reaches.
            kept = low[at] + (point >> np.uint64(32)).astype(np.int64) % width[at] < weight[at]
            slot = (point[kept] & np.uint64(0xFFFFFFFF)).astype(np.int64) % SLOTS
            points.append((doc[at[kept]] * SLOTS + slot, time[kept], point[kept]))
        place, time, point = (np.concatenate(x) for x in zip(*points))
        order = np.lexsort((time, place))
        place, point = place[order], point[order]
        first = np.concatenate([[True], place[1:] != place[:-1]])[: len(place)]
        out.reshape(-1)[place[first]] = point[first] | np.uint64(1)
        open_ = open_[(out[open_] == 0).any(1)]
        until[open_] *= 2
    return out


@F.arrow_udf(T.ArrayType(T.LongType()))
def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For a lower-cased text, one key for each band of its signature; null without words."""
    for texts in batches:
        keys = [np.zeros((0, BANDS), np.uint64)]
        for data, offsets in slices(texts, SLICE):
            doc, h = shingles(data, offsets)
            # 20 bits for the text and 44 for the shingle: one sort finds and counts equal ones.
            packed, weight = np.unique(doc.astype(np.uint64) << np.uint64(44) | h >> np.uint64(20), return_counts=True)
            found = signatures((packed >> np.uint64(44)).astype(np.int64), packed & np.uint64((1 << 44) - 1), weight, len(offsets) - 1)
            bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None], len(found), 0)
            for k in range(ROWS):
                bands = mix(bands + found[:, k::ROWS] * _FACTORS[k])
            keys.append(np.where(found[:, :1] > 0, bands, 0))
        all_keys = np.concatenate(keys)
        lists = pa.array(np.append(np.arange(len(all_keys)), len(all_keys)) * BANDS, pa.int32(), mask=np.append(all_keys[:, 0] == 0, False))
        yield pa.ListArray.from_arrays(lists, all_keys.view(np.int64).ravel())


@F.arrow_udf(T.BinaryType())
def shingle_bag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The sorted 32-bit hashes of all shingles of a lower-cased text, repeated ones included."""
    for texts in batches:
        bags = []
        for data, offsets in slices(texts):
            doc, h = shingles(data, offsets)
            packed = np.sort(doc.astype(np.uint64) << np.uint64(32) | h >> np.uint64(32))
            bounds = np.searchsorted(packed >> np.uint64(32), np.arange(len(offsets)))
            raw = packed.astype(np.uint32).tobytes()
            bags += [raw[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.array(bags, pa.binary())


def count_shingles(bags: DataFrame) -> np.ndarray:
    """How often shingles occur in all ``bags``, in a fixed number of counters that shingles share by their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for bag in batch.column(0):
                total += np.bincount(np.frombuffer(bag.as_buffer(), np.uint32) % COUNTERS, minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["counter", "n"])

    found = bags.select("bag").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, np.int64)
    total[found["counter"].to_numpy()] = found["n"].to_numpy()
    return total


def rare_shingles(spark: SparkSession, bag: str, counts: np.ndarray, threshold: float) -> Column:
    """The rarest shingles of a bag, so many that two bags as similar as ``threshold`` have one of them in common.

    Of n shingles, a similar bag lacks at most (1 - threshold) * n. If all bags order
    their shingles alike, one more than that from the start must hold a common one. Any
    order will do; from rare to common, texts that share only a widespread passage have
    none in common. The k-th occurrence of a shingle counts as a shingle of its own.
    """
    shared = spark.sparkContext.broadcast(counts)

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def rarest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for bags in batches:
            found = []
            for bag in bags:
                h = np.frombuffer(bag.as_buffer(), np.uint32).astype(np.uint64)
                first = np.flatnonzero(np.append(True, h[1:] != h[:-1])[: len(h)])
                h |= runs(np.diff(np.append(first, len(h)))).astype(np.uint64) << np.uint64(32)
                most = len(h) - int(np.ceil(threshold * len(h) - 1e-9)) + 1
                order = np.lexsort((h, shared.value[(h & np.uint64(0xFFFFFFFF)) % np.uint64(COUNTERS)]))
                found.append(h[order[:most]].view(np.int64))
            sizes = np.cumsum([0, *map(len, found)])
            yield pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    return rarest(bag)


def _counted(bags: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(b) // 4 for b in bags])
    keys = np.repeat(np.arange(len(bags), dtype=np.uint64), sizes) << np.uint64(32) | np.frombuffer(b"".join(bags), np.uint32)
    return *np.unique(keys, return_counts=True), sizes


@F.arrow_udf(T.DoubleType())
def similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Weighted Jaccard similarity of two shingle bags."""
    for one, other in batches:
        found = [np.zeros(0)]
        for k in range(0, len(one), 500):
            a, a_counts, a_sizes = _counted(one[k : k + 500].to_pylist())
            b, b_counts, b_sizes = _counted(other[k : k + 500].to_pylist())
            both, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            shared = np.bincount((both >> np.uint64(32)).astype(np.int64), np.minimum(a_counts[at_a], b_counts[at_b]), len(a_sizes))
            found.append(shared / np.maximum(a_sizes + b_sizes - shared, 1))
        yield pa.array(np.concatenate(found))


def similar_pairs(left: DataFrame, stage: Stager, threshold: float) -> DataFrame:
    """Pairs (a, b) of nodes of different classes; all that reach ``threshold`` are among them.

    Two bags of n and m shingles are similar if they have threshold / (1 + threshold) *
    (n + m) in common. Where their first common shingle stands in both orders bounds
    that number, so texts with a common passage that is too short for them never pair.
    """
    rarest = F.posexplode(rare_shingles(left.sparkSession, "bag", count_shingles(left), threshold)).alias("at", "shingle")
    rare = left.select("node", "class", (F.octet_length("bag") / 4).cast("int").alias("size"), rarest)
    split = rare.groupBy("shingle").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most").select("shingle")
    rare = stage("rare", rare.join(split, "shingle"))
    part = threshold / (1 + threshold)
    # The smaller text of a pair needs fewer shingles, since the larger one must have still more in common with it.
    smaller = rare.where(F.col("size") - F.col("at") >= 2 * part * F.col("size") - 1e-6)
    larger = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "class", "size", "at")))
    in_common = F.least(F.col("size") - F.col("at"), F.col("other_size") - F.col("other_at"))
    fits = (F.struct("size", "node") < F.struct("other_size", "other_node")) & (F.col("class") != F.col("other_class"))
    pairs = smaller.join(larger, "shingle").where(fits & (in_common >= part * (F.col("size") + F.col("other_size")) - 1e-6))
    return pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))


def near_copy_classes(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id``, ``n_texts`` (different texts in the class) and ``text_key``.

    Two texts are linked if the weighted Jaccard similarity of their five-word
    shingles, ignoring case and punctuation, is at least ``threshold`` and their
    signatures agree in a band, which at 0.8 fails for one pair in 20,000. A class is
    all that links connect, and its id the smallest document id in it. Texts without
    a word, null ones included, are alone in their class.

    Equal texts are one node. Candidates of a band are compared with a single pivot
    first; once it has joined a group of near copies, only texts of the band that
    are still in different classes are compared with each other, if one of their rarest
    shingles is the same, as it is for all texts that similar. A group of any size costs
    few comparisons, and no candidate pair across classes is left out.
    """
    stage = Stager(docs.sparkSession)
    lower = F.lower(F.coalesce(text, F.lit("")))
    rows = docs.select(F.col(id_column).alias("id"), F.unhex(F.md5(lower)).alias("node"), lower.alias("text"))
    signed = stage("signatures", rows.select("id", "node", signature("text").alias("signature")))
    distinct = signed.where("signature IS NOT NULL").groupBy("node").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))

    keys = stage("keys", distinct.select("node", "id", F.explode("signature").alias("band")))
    shared = keys.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stage("members", keys.join(shared, "band"))
    # The original of a group of near copies agrees with most of them in every band, which makes it the best pivot.
    popular = members.groupBy("node").agg(F.sum("n").alias("popularity"))
    members = stage("ranked_members", members.drop("n").join(popular, "node"))

    wanted = members.select("node", "id").distinct()
    bags = stage("bags", rows.join(wanted, ["node", "id"], "left_semi").select("node", shingle_bag("text").alias("bag")).dropDuplicates(["node"]))

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        first, second = (bags.select(F.col("node").alias(n), F.col("bag").alias(f"{n}_bag")) for n in "ab")
        compared = pairs.distinct().join(first, "a").join(second, "b").select("a", "b", similarity("a_bag", "b_bag").alias("similarity"))
        return stage(name, compared.where(F.col("similarity") >= threshold).select("a", "b"))

    def joined(links: DataFrame, name: str) -> DataFrame:
        found = components(links, stage, name)
        return stage(f"{name}_classes", wanted.select("node").join(found, "node", "left").select("node", F.coalesce("component", "node").alias("class")))

    pivots = members.groupBy("band").agg(F.max(F.struct("popularity", "node"))["node"].alias("pivot"))
    pairs = members.join(pivots, "band").where("node != pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
    links = similar(pairs, "like_pivots")
    placed = members.join(joined(links, "groups"), "node")
    split = placed.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least != most").select("band")
    left = stage("left", placed.join(split, "band").select("node", "class").distinct().join(bags, "node"))
    links = links.union(similar(similar_pairs(left, stage, threshold), "like_others"))
    classes = joined(links, "links")

    nodes = distinct.select("node", "id").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    smallest = nodes.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("n_texts"))
    nodes = nodes.join(smallest, "class").select("node", "class_id", "n_texts")
    result = signed.select("id", F.when(F.col("signature").isNotNull(), F.col("node")).alias("node")).join(nodes, "node", "left")
    return result.select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_texts", F.lit(1)).alias("n_texts"), F.col("node").alias("text_key"))


def drop_near_copies(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the smallest id.

    Texts without a word stay, and so do rows without an id.
    """
    found = near_copy_classes(docs, id_column=id_column, text=text)
    gone = found.where(F.col(id_column) != F.col("class_id")).select(F.col(id_column).alias("_id"), F.col("text_key").alias("_key")).where("_key IS NOT NULL").distinct()
    keyed = docs.withColumn("_id", F.col(id_column)).withColumn("_key", F.unhex(F.md5(F.lower(F.coalesce(text, F.lit(""))))))
    return keyed.join(gone, ["_id", "_key"], "left_anti").dropDuplicates(["_id", "_key"]).select(*docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and whether it is the one to keep."""
    found = near_copy_classes(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.drop("text_key").withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
