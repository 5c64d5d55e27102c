"""Mix corpus sources to target weights.

Documents are dealt to blocks of their source, a permutation of the blocks is
drawn until the source's target is met, and a splitting tree shares the drawn
blocks among output shards: each node halves its shards and passes a
multivariate-hypergeometric draw of its block quotas to the left half. Everything
is expressed with DataFrame functions and seeded hashes, so a rerun gives the
same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payerlake.plans.staging import Stager

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1_000_000
BLOCK_DOCUMENTS = 20_000
SHARE = 1.5
MOST_REPEATS = 2


def uniform(*keys: Column | int | str) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.pmod(F.xxhash64(*(k if isinstance(k, Column) else F.lit(k) for k in keys)), F.lit(1 << 53)) / float(1 << 53)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to a table of one row per source with its ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words in that proportion. No target exceeds ``most`` times
    its source's size; what is cut off goes to the others by weight until none is
    above. Sources that end at their limit are those with the least size for their
    weight, so one pass in that order finds the final level.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    rows = sources.withColumn("_weight", weight).withColumn("_limit", F.col("source_size") * float(most))
    everything = Window.partitionBy(F.lit(0))
    fullest = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", left / weight_left)
    # The first source that the level leaves below its limit sets the level of all after it.
    level = F.min(F.when(F.col("_level") * F.col("_weight") < F.col("_limit"), F.struct(F.col("_limit") / F.col("_weight"), F.col("_level")))).over(everything)
    target = F.least("_limit", F.coalesce(level["_level"] * F.col("_weight"), F.col("_limit")))
    return rows.withColumn("target", target).drop("_weight", "_limit", "_level")


def split_quotas(drawn: DataFrame, shards: int, seed: int) -> DataFrame:
    """Share block quotas among shards.

    ``drawn`` has one row per source with its number of ``blocks``. The result has a
    row for each source and shard that gets blocks: ``shard``, ``blocks`` and
    ``first``, the number of the source's blocks that earlier shards have. Shards get
    equal numbers of blocks, give or take one. A node draws one number per block in
    it, so work is the number of blocks times the depth of the tree.
    """
    nodes = drawn.groupBy().agg(F.sort_array(F.collect_list(F.struct("source_id", F.col("blocks").cast("bigint").alias("blocks")))).alias("quotas"))
    nodes = nodes.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), "quotas")
    for level in range((shards - 1).bit_length()):
        middle = F.expr("low + (high - low + 1) div 2")
        total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda n, q: n + q["blocks"])
        room = F.floor(total * (middle - F.col("low")) / (F.col("high") - F.col("low")) + uniform(seed, level, F.col("low")))
        # State: blocks left to deal, room left on the left side, blocks dealt there for each source.
        start = F.struct(total.alias("rest"), F.least(room, total).cast("bigint").alias("room"), F.array().cast("array<bigint>").alias("left"))

        def deal(state: Column, quota: Column) -> Column:
            def one(s: Column, k: Column) -> Column:
                took = (uniform(seed, level, F.col("low"), quota["source_id"], k) * s["rest"] < s["room"]).cast("bigint")
                return F.struct((s["rest"] - 1).alias("rest"), (s["room"] - took).alias("room"), (s["taken"] + took).alias("taken"))

            begun = F.struct(state["rest"].alias("rest"), state["room"].alias("room"), F.lit(0).cast("bigint").alias("taken"))
            blocks = F.when(quota["blocks"] > 0, F.sequence(F.lit(1).cast("bigint"), quota["blocks"])).otherwise(F.array().cast("array<bigint>"))
            done = F.aggregate(blocks, begun, one)
            return F.transform(F.array(done), lambda d: F.struct(d["rest"].alias("rest"), d["room"].alias("room"), F.concat(state["left"], F.array(d["taken"])).alias("left")))[0]

        dealt = nodes.withColumn("middle", middle).withColumn("dealt", F.aggregate("quotas", start, deal)["left"])
        to_left = F.zip_with("quotas", "dealt", lambda q, n: F.struct(q["source_id"].alias("source_id"), n.alias("blocks")))
        to_right = F.zip_with("quotas", "dealt", lambda q, n: F.struct(q["source_id"].alias("source_id"), (q["blocks"] - n).alias("blocks")))
        halves = F.array(
            F.struct(F.col("low").alias("low"), F.col("middle").alias("high"), to_left.alias("quotas")),
            F.struct(F.col("middle").alias("low"), F.col("high").alias("high"), to_right.alias("quotas")),
        )
        whole = F.array(F.struct("low", "high", "quotas"))
        nodes = dealt.select(F.explode(F.when(F.col("high") - F.col("low") > 1, halves).otherwise(whole)).alias("node")).select("node.*")
    quotas = nodes.select(F.col("low").alias("shard"), F.inline("quotas")).where("blocks > 0")
    earlier = Window.partitionBy("source_id").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return quotas.withColumn("first", F.coalesce(F.sum("blocks").over(earlier), F.lit(0)))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = SHARE,
    shards: int = 16,
    seed: int = 1,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """One row per document: how often and how far the mix takes it, and where it goes.

    Columns: the id, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``draws``, an array of (shard, position, words) with one entry for each time the
    document is taken. Sorting a shard by position gives its shuffled order. A
    source's words come to its target, rounded down to whole words: whole passes
    over all its blocks, then blocks in a drawn order, the last block and in it the
    last document in part.

    A null text has size 0 and null is a source of its own. Documents without words
    are in no draw of a part pass. Repeated rows are mixed as separate documents.
    Blocks hold about a million words or 20,000 documents, whatever the source's size,
    so a source with most of the corpus is spread over many tasks.
    """
    stage = Stager(docs.sparkSession)
    words = F.when(F.col(text).isNull(), 0).otherwise(F.regexp_count(text, F.lit(WORD))).cast("bigint")
    rows = stage("sizes", docs.select(F.col(id_column).alias("id"), F.col(source).alias("source"), words.alias("size")))

    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = source_targets(sources, weights, share).withColumn("source_id", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    n_blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.ceil(F.col("n") / BLOCK_DOCUMENTS))
    sources = stage("sources", sources.select("source", "source_id", "source_size", F.floor("target").alias("goal"), "target", n_blocks.alias("n_blocks")))

    order = F.xxhash64(F.lit(seed), "id", "size")
    rows = rows.join(sources, rows["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    rows = rows.withColumn("order", order).withColumn("block", F.pmod("order", "n_blocks"))

    # Pass p takes min(size, goal - p * size) words of a source; only its last pass can be a part.
    blocks = rows.groupBy("source_id", "block").agg(F.sum("size").alias("block_size"), F.first("source_size").alias("source_size"), F.first("goal").alias("goal"))
    passes = F.explode(F.sequence(F.lit(0), F.ceil(F.col("goal") / F.col("source_size")).cast("int") - 1))
    blocks = blocks.where("goal > 0").select("*", passes.alias("pass"))
    drawn = Window.partitionBy("source_id").orderBy("pass", uniform(seed, F.col("source_id"), F.col("pass"), F.col("block")), "block")
    before = F.coalesce(F.sum("block_size").over(drawn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = blocks.withColumn("take", F.least("block_size", F.col("goal") - before)).where("take > 0").withColumn("slot", F.row_number().over(drawn) - 1)
    blocks = stage("blocks", blocks.select("source_id", "block", "pass", "slot", "take"))

    quotas = split_quotas(blocks.groupBy("source_id").agg(F.count("*").alias("blocks")), shards, seed)
    slots = quotas.select("source_id", "shard", F.explode(F.expr("sequence(first, first + blocks - 1)")).alias("slot"))
    plan = blocks.join(slots, ["source_id", "slot"]).groupBy("source_id", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard", "take"))).alias("plan"))

    within = Window.partitionBy("source_id", "block").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.join(plan, ["source_id", "block"], "left").withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    draws = F.transform(
        F.coalesce("plan", F.array().cast("array<struct<pass: int, shard: int, take: bigint>>")),
        lambda p: F.struct(
            p["shard"].alias("shard"),
            F.xxhash64(F.lit(seed), p["pass"], F.col("order")).alias("position"),
            F.greatest(F.lit(0), F.least(F.col("size"), p["take"] - F.col("before"))).alias("words"),
        ),
    )
    return placed.select(
        F.col("id").alias(id_column), F.col("source").alias(source), "size", "source_size", "target", F.filter(draws, lambda d: d["words"] > 0).alias("draws")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus in the columns of ``docs``, plus ``shard``, in shuffled order within each shard.

    A document stands there whole, once for each time the mix takes it. The one at which
    a source's target is met stays if that comes nearer to the target than leaving it out.
    A column ``shard`` of ``docs`` is replaced; repeated rows count as separate documents.
    """
    mixed = mix_sources(docs, **options)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    kept = [c for c in docs.columns if c != "shard"]
    rows = docs.select(F.struct(*kept).alias("row"), F.xxhash64("text").alias("order"), F.col("doc_id").alias("id"), "source", size.alias("size"))
    taken = mixed.select(F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), F.col("size").alias("taken_size"), "draws")
    # Repeated rows are numbered, so that each gets its own draws.
    rows = rows.withColumn("copy", F.row_number().over(Window.partitionBy("id", "source", "size").orderBy("order")))
    taken = taken.withColumn("taken_copy", F.row_number().over(Window.partitionBy("taken_id", "taken_source", "taken_size").orderBy("draws")))
    same = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in ("id", "source", "size", "copy")]
    joined = rows.join(taken.select("*", F.explode("draws").alias("draw")).drop("draws"), same)
    placed = joined.where(F.col("draw.words") * 2 >= F.col("size")).select("row", "draw.shard", "draw.position")
    ordered = placed.repartition("shard", F.shiftright("position", 58)).sortWithinPartitions("shard", "position")
    return ordered.select(*(F.col("row")[c].alias(c) for c in kept), "shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    taken = F.aggregate("draws", F.lit(0).cast("bigint"), lambda n, d: n + d["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")
