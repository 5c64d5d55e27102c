"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder), where docs is what the stage before it
kept and folder holds the other tables, and returns a DataFrame. ``run`` writes
every stage's result to the shared folder and reads it back, so a lost executor
never costs an earlier stage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm import bpe, mixing, near_copies, quality, toxicity
from payerlake.plans.staging import Stager


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, learned from their own heuristic votes, accepts."""
    return docs.where(quality.quality(spark, "text", quality.learn_quality(docs)) >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored below 0.5 by a network that learns from the labelled ones among them."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity(spark, F.lower("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's target weight asks, in shuffled order."""
    return mixing.mixed_documents(docs).drop("shard")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near-duplicate documents", drop_near_copies),
    ("source mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    stage = Stager(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, function) in enumerate(STAGES):
        docs = stage(f"stage_{k}", function(spark, docs, folder))
    return docs
