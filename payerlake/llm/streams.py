"""Work on the ordered rows of a key that needs little memory however many rows the key has."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, key: str, order: list[str], text: str, separator: str) -> DataFrame:
    """``key`` and ``sha256``, the hash in lowercase hex of the key's texts in order, joined by ``separator``.

    Spark sorts the rows, on disk if need be, and each task feeds them to the hash as they come.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys, done = [], []
            for k, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or k != current:
                    if state is not None:
                        keys.append(current)
                        done.append(state.hexdigest())
                    current, state = k, hashlib.sha256(t.encode())
                else:
                    state.update(separator.encode() + t.encode())
            yield pa.record_batch([pa.array(keys, batch.column(0).type), pa.array(done, pa.string())], ["key", "sha256"])
        if state is not None:
            yield pa.record_batch([pa.array([current], batch.column(0).type), pa.array([state.hexdigest()])], ["key", "sha256"])

    kind = rows.schema[key].dataType.simpleString()
    ordered = rows.repartition(key).sortWithinPartitions(key, *order).select(key, text)
    return ordered.mapInArrow(digests, f"key {kind}, sha256 string").withColumnRenamed("key", key)
