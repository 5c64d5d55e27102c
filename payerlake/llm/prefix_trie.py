"""The trie of openings that conversations share.

Conversations that start with the same turns can be encoded or stored once up to the
point where they part. Every distinct sequence of first turns is a node of a trie.
Most nodes belong to a single conversation, and a count-min sketch of all openings
proves that for nearly all of them: it never counts too few, so an estimate of one is
exact. Such tails are written where they are found. Only openings that may be shared
are shuffled and grouped, by their exact digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payerlake.llm.streams import joined_sha256
from payerlake.plans.staging import Stager

ROOT = bytes(16)
ROWS = 3
MOST_CELLS = 1 << 26  # per sketch; two bits a cell
PIECE = 1 << 16
BUSY = 1000
PATHS = "conv_id bigint, depth int, prefix binary, parent binary, length bigint, last boolean"


def opening_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every opening of every conversation, from the ordered digests of its turns; none is longest in memory."""
    names = [c.split()[0] for c in PATHS.split(", ")]
    held, out = None, []

    def flush(last: bool) -> None:
        if held:
            out.append((*held, last))

    def written() -> pa.RecordBatch:
        columns = zip(*out) if out else [()] * 6
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())
        batch = pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        out.clear()
        return batch

    for batch in batches:
        for conversation, turn, length in zip(*(c.to_pylist() for c in batch.columns)):
            if held is None or held[0] != conversation:
                flush(True)
                held = conversation, 0, ROOT, None, 0
            if turn is not None:
                flush(False)
                held = conversation, held[1] + 1, hashlib.blake2b(held[2] + turn, digest_size=16).digest(), held[2], length
        yield written()
    flush(True)
    yield written()


def cells(prefixes: pa.Array, width: int) -> np.ndarray:
    """The sketch's cell for each opening, one line for each of its ROWS rows."""
    halves = np.frombuffer(b"".join(prefixes.to_pylist()), np.uint64).reshape(-1, 2)
    row = np.arange(ROWS, dtype=np.uint64)[:, None]
    return ((halves[:, 0] + row * (halves[:, 1] | np.uint64(1))) % np.uint64(width) + row * np.uint64(width)).astype(np.int64)


def sketch_openings(paths: DataFrame, width: int) -> np.ndarray:
    """Bits of a count-min sketch that stops counting at two: set where a cell was hit more than once.

    Every task sketches its own rows; equal pieces of the sketches meet in one task and
    are merged as they come. The result has a fixed size.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, more = np.zeros((2, -(-ROWS * width // (8 * PIECE)) * 8 * PIECE), bool)
        for batch in batches:
            if len(batch):
                hit, times = np.unique(cells(batch.column(0), width), return_counts=True)
                more[hit[(times > 1) | once[hit]]] = True
                once[hit] = True
        once, more = (np.packbits(x).reshape(-1, PIECE) for x in (once, more))
        for k in np.flatnonzero(once.any(1)).tolist():
            yield pa.record_batch([pa.array([k]), pa.array([once[k].tobytes()]), pa.array([more[k].tobytes()])], ["piece", "once", "more"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for k, *bits in zip(*(c.to_pylist() for c in batch.columns)):
                once, more = (np.frombuffer(b, np.uint8) for b in bits)
                if k in merged:
                    merged[k] = [merged[k][0] | once, merged[k][1] | more | (merged[k][0] & once)]
                else:
                    merged[k] = [once, more]
        for k, (_, more) in merged.items():
            yield pa.record_batch([pa.array([k]), pa.array([more.tobytes()])], ["piece", "more"])

    pieces = paths.select("prefix").mapInArrow(sketch, "piece bigint, once binary, more binary").repartition("piece")
    bits = np.zeros((-(-ROWS * width // (8 * PIECE)), PIECE), np.uint8)
    for row in pieces.mapInArrow(merge, "piece bigint, more binary").collect():
        bits[row.piece] = np.frombuffer(row.more, np.uint8)
    return bits.ravel()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text), from the root on.

    A node is named by ``conv_id``, the smallest conversation that starts with it, and
    its ``depth`` in turns; ``parent_conv_id`` names its parent. ``n_convs`` conversations
    start with it, ``n_children`` nodes follow it, ``n_leaves`` nodes without children are
    in its subtree, itself included. ``saved_tokens`` is what sharing saves in the subtree:
    the length in code points of each node's last text, once for every conversation but
    the first. ``ends_sha256`` hashes the ids of the conversations that end there.

    ``conversations`` may list ids (conv_id) of conversations without turns. Null roles and
    texts are empty ones. Null turn numbers come first, and turns of one number are ordered
    by role and digest; repeated rows are repeated turns. Other columns are ignored. An
    empty table has no nodes.
    """
    spark, stage = turns.sparkSession, Stager(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), role.alias("role"), digest.alias("digest"), F.char_length(text).cast("bigint").alias("length"))
    if conversations is not None:
        none = [F.lit(None).cast(t) for t in ("bigint", "string", "binary", "bigint")]
        rows = rows.union(conversations.select(F.col("conv_id").cast("bigint"), *none))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "digest", "length")
    paths = stage("paths", ordered.mapInArrow(opening_digests, PATHS))

    width = min(MOST_CELLS // ROWS, max(1 << 12, 8 * paths.count()))
    sketch = spark.sparkContext.broadcast(sketch_openings(paths, width))

    @F.arrow_udf("boolean")
    def alone(prefixes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in prefixes:
            at = cells(batch.fill_null(ROOT), width)
            yield pa.array((sketch.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1 == 0).any(0))

    paths = paths.withColumn("alone", alone("prefix")).withColumn("parent_conv_id", F.when((F.col("depth") > 0) & alone("parent"), F.col("conv_id")))
    own = F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise("")
    tail = {"n_convs": F.lit(1), "n_children": F.when(F.col("last"), 0).otherwise(1), "n_leaves": F.lit(1), "saved_tokens": F.lit(0)}
    counts = [value.cast("bigint").alias(name) for name, value in tail.items()]
    tails = paths.where("alone").select("conv_id", "depth", "parent", "parent_conv_id", *counts, F.sha2(own.cast("binary"), 256).alias("ends_sha256"))

    shared = paths.where("NOT alone").drop("alone")
    last = F.col("last").cast("bigint")
    # A node's smallest conversation stands for it, and passes what the node counts on to all nodes above.
    heads = shared.groupBy("prefix", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.sum(last).alias("ends"))
    rows = shared.join(heads.drop("prefix"), ["conv_id", "depth"], "left")
    upwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    head, below = F.col("n").isNotNull(), F.lag(F.struct("depth", "n")).over(upwards)
    leaf = F.when(~F.col("last"), 1).when(head & (F.col("n") == F.col("ends")), 1).otherwise(0)
    child = F.when(F.col("last"), 0).when((below["depth"] == F.col("depth") + 1) & below["n"].isNull(), 0).otherwise(1)
    saved = F.sum(F.coalesce((F.col("n") - 1) * F.col("length"), F.lit(0)))
    rows = rows.select("*", F.first(leaf).over(upwards).alias("leaf"), child.alias("child"), saved.over(upwards).alias("saved"))
    nodes = rows.groupBy("prefix", "depth", "parent").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    # Blocks of neighbouring ids are joined first: a hot node's ids reach the hash in few rows.
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    ends = shared.where("last").groupBy("prefix", F.floor(F.col("conv_id") / 4096).alias("block")).agg(ids.alias("ids"))
    nodes = nodes.join(joined_sha256(ends, "prefix", ["block"], "ids", ","), "prefix", "left")
    nodes = stage("nodes", nodes.withColumn("ends_sha256", F.coalesce("sha256", F.sha2(F.lit(b""), 256))).drop("sha256"))

    # At most BUSY nodes have more than their share of all children: these are sent to every task.
    found = tails.unionByName(nodes.drop("prefix"))
    open_ = found.where("parent_conv_id IS NULL AND depth > 0").drop("parent_conv_id")
    children = nodes.agg(F.sum("n_children")).first()[0] or 0
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") > children / BUSY).alias("busy"))
    busy = F.broadcast(parents.where("busy").drop("busy"))
    placed = open_.join(busy, "parent").unionByName(open_.join(busy, "parent", "left_anti").join(parents.where("NOT busy").drop("busy"), "parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = found.where("parent_conv_id IS NOT NULL OR depth = 0").select(columns).union(placed.select(columns))
    return whole.withColumn("depth", F.col("depth").cast("bigint"))
