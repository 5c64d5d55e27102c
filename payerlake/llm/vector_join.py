"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine reaches a threshold lie within a distance epsilon of each
other, and so do their projections on any principal axis. Vectors are sorted by
their grid cells of side epsilon on the leading axes and packed into blocks in that
order. Intervals of the sequence are then joined recursively: pairs of intervals
whose bounding boxes are further apart than epsilon are skipped with all they
hold, and only the blocks that remain are compared vector by vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payerlake.llm.components import components
from payerlake.plans.staging import Stager

AXES = 3
BLOCK = 1024
FANOUT = 8
SAMPLE = 5000

BLOCK_SCHEMA = (
    "part int, place int, label string, low array<double>, high array<double>, vectors binary, "
    "members array<struct<key: struct<h1: bigint, h2: bigint>, copies: bigint, first_id: bigint>>"
)
FOUND_SCHEMA = "node bigint, links bigint, root bigint"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of doubles, shorter vectors filled up with zeros, scaled to length 1."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Leading axes of about ``SAMPLE`` vectors. Any axes give the same links; good ones skip more."""
    share = SAMPLE / max(vectors.count(), 1)
    sample = vectors.where(F.pmod(F.col("key.h1"), F.lit(1 << 30)) < share * float(1 << 30)).select("embedding").toArrow()["embedding"].combine_chunks()
    unit = _matrix(sample, width)
    _, axes = np.linalg.eigh(np.cov(unit.T, bias=True).reshape(width, width) if len(unit) else np.eye(width))
    return axes[:, ::-1][:, :AXES]


def pack_blocks(vectors: DataFrame, epsilon: float, width: int, axes: np.ndarray) -> DataFrame:
    """Vectors in epsilon grid order, in blocks of one label with the bounds of their projections."""

    @F.arrow_udf("array<double>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            shadow = _matrix(batch, width) @ axes
            yield pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * shadow.shape[1], shadow.ravel())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held = 0, None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            labels = rows["label"].to_numpy()
            starts = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1).tolist(), len(labels)]
            cuts = [k for a, b in zip(starts, starts[1:]) for k in range(a, b, BLOCK)]
            # The last block may go on in the next batch.
            for a, b in zip(cuts, cuts[1:]):
                yield block(rows.slice(a, b - a), place)
                place += 1
            held = rows.slice(cuts[-1]) if cuts else None
        if held is not None:
            yield block(held, place)

    def block(rows: pa.Table, place: int) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        shadow = np.array(rows["shadow"].to_pylist())
        values = {
            "part": TaskContext.get().partitionId(), "place": place, "label": rows["label"][0].as_py(), "low": shadow.min(0).tolist(), "high": shadow.max(0).tolist(),
            "vectors": _matrix(rows["embedding"].chunk(0), width).tobytes(), "members": rows.select(["key", "copies", "first_id"]).to_pylist(),
        }
        fields = [("part", pa.int32()), ("place", pa.int32()), ("label", pa.string()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("vectors", pa.binary())]
        member = pa.struct([("key", pa.struct([("h1", pa.int64()), ("h2", pa.int64())])), ("copies", pa.int64()), ("first_id", pa.int64())])
        return pa.RecordBatch.from_pylist([values], pa.schema([*fields, ("members", pa.list_(member))]))

    cells = F.transform("shadow", lambda x: F.floor(x / epsilon))
    ordered = vectors.withColumn("shadow", project("embedding")).withColumn("cells", cells).repartitionByRange("label", "cells", "key").sortWithinPartitions("label", "cells", "key")
    return ordered.select("label", "shadow", "embedding", "key", "copies", "first_id").mapInArrow(pack, BLOCK_SCHEMA)


def near_blocks(boxes: DataFrame, epsilon: float) -> DataFrame:
    """Pairs (a, b) of block numbers, a <= b, that can hold vectors within epsilon.

    ``boxes`` has ``number``, ``label``, ``low`` and ``high`` for each block. The
    recursion starts with the whole sequence joined to itself.
    """
    depth = max(1, math.ceil(math.log(max(boxes.count(), 2), FANOUT)))
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "a bigint, b bigint")
    for level in reversed(range(depth)):
        interval = F.floor(F.col("number") / FANOUT**level).cast("bigint")
        bounds = [f(F.col(side)[k]).alias(f"{side}{k}") for side, f in (("low", F.min), ("high", F.max)) for k in range(AXES)]
        level_boxes = boxes.groupBy(interval.alias("n")).agg(F.min("label").alias("from"), F.max("label").alias("to"), *bounds)

        def side(name: str, table: DataFrame = level_boxes) -> DataFrame:
            return table.select(F.floor(F.col("n") / FANOUT).cast("bigint").alias(name), F.struct("*").alias(f"{name}_box"))

        def apart(k: int) -> Column:
            return F.greatest(F.col(f"a_box.low{k}") - F.col(f"b_box.high{k}"), F.col(f"b_box.low{k}") - F.col(f"a_box.high{k}"))

        pairs = pairs.join(side("a"), "a").join(side("b"), "b")
        pairs = pairs.where("a_box.n <= b_box.n AND a_box.from <= b_box.to AND b_box.from <= a_box.to")
        for k in range(AXES):
            # A missing axis (vectors of one or two numbers) separates nothing.
            pairs = pairs.where(F.coalesce(apart(k) <= epsilon, F.lit(True)))
        pairs = pairs.select(F.col("a_box.n").alias("a"), F.col("b_box.n").alias("b"))
    return pairs


def compare_blocks(pairs: DataFrame, blocks: DataFrame, threshold: float, width: int) -> DataFrame:
    """Links within pairs of blocks: for each linked vector the number of its partners here and the least node it reaches.

    All links are counted but not written out one by one, so a large group of near
    copies gives a row for each vector, not for each pair.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                a, b, left, right, left_copies, right_copies = (c[k] for c in batch.columns)
                first, second = (np.frombuffer(v.as_buffer(), np.float64).reshape(-1, width) for v in (left, right))
                linked = first @ second.T >= threshold
                if a.as_py() == b.as_py():
                    np.fill_diagonal(linked, False)
                rows, columns = linked.any(1), linked.any(0)
                if not rows.any():
                    continue
                linked = linked[rows][:, columns]
                nodes = [a.as_py() * BLOCK + np.flatnonzero(rows), b.as_py() * BLOCK + np.flatnonzero(columns)]
                roots = [n.copy() for n in nodes]
                while True:
                    up = np.minimum(roots[0], np.where(linked, roots[1], np.iinfo(np.int64).max).min(1))
                    down = np.minimum(roots[1], np.where(linked, up[:, None], np.iinfo(np.int64).max).min(0))
                    if (up == roots[0]).all() and (down == roots[1]).all():
                        break
                    roots = [up, down]
                counts = [linked @ right_copies.values.to_numpy()[columns], left_copies.values.to_numpy()[rows] @ linked]
                if a.as_py() == b.as_py():  # both sides show the same links
                    counts[1] = np.zeros_like(counts[1])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (nodes, counts, roots)], ["node", "links", "root"])

    copies = F.transform("members", lambda m: m["copies"])
    side = {n: blocks.select(F.col("number").alias(n), F.col("vectors").alias(f"{n}_vectors"), copies.alias(f"{n}_copies")) for n in "ab"}
    joined = pairs.join(side["a"], "a").join(side["b"], "b")
    return joined.select("a", "b", "a_vectors", "b_vectors", "a_copies", "b_copies").mapInArrow(compare, FOUND_SCHEMA)


def link_vectors(vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null, they have the same
    length and their cosine, in double precision, is at least ``threshold``. Null and
    zero vectors and those with a null or non-finite number have no links. A
    component's id is its smallest vector id, and that vector is the one to keep.
    Equal vectors are compared once and counted as often as they occur.
    """
    stage = Stager(vectors.sparkSession)
    epsilon = math.sqrt(2 - 2 * threshold) * (1 + 1e-9) + 1e-12
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.col(label).isNotNull() & F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)
    group = F.concat_ws("/", F.col(label).cast("string"), F.size(vector))
    key = F.struct(F.xxhash64(vector, group).alias("h1"), F.xxhash64(F.lit(1), vector, group).alias("h2"))
    rows = vectors.select(F.col(id_column).alias("id"), F.when(F.coalesce(valid, F.lit(False)), key).alias("key"), F.col(vector).alias("embedding"), group.alias("label"))

    distinct = rows.where("key IS NOT NULL").groupBy("key").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("id").alias("first_id"))
    distinct = stage("distinct", distinct)
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1
    packed = stage("blocks", pack_blocks(distinct, epsilon, width, principal_axes(distinct, width)))
    numbers = packed.select("part", "place", (F.row_number().over(Window.orderBy("part", "place")) - 1).cast("bigint").alias("number"))
    blocks = packed.join(numbers, ["part", "place"])
    pairs = stage("pairs", near_blocks(stage("boxes", blocks.select("number", "label", "low", "high")), epsilon))
    found = stage("found", compare_blocks(pairs, blocks, threshold, width))

    nodes = blocks.select("number", F.posexplode("members").alias("at", "member")).select((F.col("number") * BLOCK + F.col("at")).alias("node"), "member.*")
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")), stage)
    nodes = nodes.join(counted, "node", "left").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(smallest, "component").select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    result = rows.select("id", "key").join(nodes, "key", "left")
    component = F.coalesce("component_id", "id")
    return result.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings within each label, at a cosine of 0.98 or more."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
