"""Token counts of texts, kept in a cache keyed by content and tokenizer version."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.plans.staging import Stager

TOKENIZER_FILE = "piece_bpe_32k.model"
CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"
ROWS = 500
SPACE_MARK = "\u2581"
CACHED_STRINGS = 1 << 20


class PieceCounter:
    """Counts the pieces of whole texts, encoding each distinct string between spaces once.

    Where no piece of the vocabulary has a space mark after another character, a text
    can be cut before every space that follows a character, and the counts of the
    parts add up to that of the text. Other vocabularies get each text in one part.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.part = re.compile("(?s).+" if any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces) else " +[^ ]*")
        self.known = {" ": 1}

    def count(self, texts: list[str]) -> list[int]:
        # The encoder puts one space before a text that isn't empty, so a part loses its own first one.
        parts = [self.part.findall(" " + t.replace(SPACE_MARK, " ")) if t else [] for t in texts]
        if len(self.known) > CACHED_STRINGS:
            self.known = {" ": 1}
        new = list({p for found in parts for p in found if p not in self.known})
        self.known.update(zip(new, map(len, self.processor.encode([p[1:] for p in new], num_threads=1))))
        return [sum(map(self.known.__getitem__, found)) for found in parts]


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def piece_count(spark: SparkSession, text: str | Column, model: bytes) -> Column:
    """Number of pieces of each whole text, without begin or end marks."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(shared.value)
        for texts in batches:
            yield pa.array([n for k in range(0, len(texts), ROWS) for n in counter.count(texts[k : k + ROWS].to_pylist())], pa.int64())

    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache`` is a folder that every executor reaches. It holds one count per text
    digest and tokenizer digest. Texts whose digest it lacks are encoded once each,
    however many documents repeat them, and their counts are appended, so a later
    call encodes only new texts and a changed tokenizer file never reuses old
    counts. Content is normalised only where that cannot change a count: a null
    text is the empty text. Repeated rows stay, each with its count; other columns
    are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    digest = F.unhex(F.sha2("_text", 256)).alias("content")

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)

    def stored() -> DataFrame:
        kept = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return kept.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))  # two writers may have added the same text

    # Copies meet within each task first, so one text that fills a third of the table is shuffled once a task.
    distinct = rows.groupBy(digest).agg(F.first("_text").alias("_text"))
    missing = distinct.join(stored(), "content", "left_anti")
    (
        missing.select("content", piece_count(spark, "_text", model).alias("n_tokens"), F.lit(version).alias("tokenizer"))
        .write.mode("append").partitionBy("tokenizer").parquet(cache)
    )
    measured = rows.select(id_column, F.octet_length("_text").cast("bigint").alias("n_bytes"), digest)
    return measured.join(stored(), "content", "left").select(id_column, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, cache: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    Without a ``cache`` folder the counts go to a new one, so every text is encoded.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counted = count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, cache or Stager(spark).path("token_counts"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
