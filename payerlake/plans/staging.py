"""Where shared intermediate tables are written to cut long query plans.

Marts reuse intermediates many times (encounter data feeds the core tables,
which feed readmissions, CCSR, chronic conditions and risk scores). Caching
does not shorten a logical plan, so shared intermediates are written as
Parquet under the session's checkpoint folder and read back. A written table
also survives lost executors: later stages re-read it instead of recomputing
its lineage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_dir(spark: SparkSession) -> str:
    """The folder for intermediate tables, reachable by the driver and every executor.

    It is the one named by ``spark.checkpoint.dir``; where that is unset, a folder
    inside ``spark.sql.warehouse.dir``, which the whole cluster shares as well.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    return folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staging"


class Stager:
    """Writes intermediates of one build to ``<checkpoint dir>/payerlake-<id>/<name>``."""

    def __init__(self, spark: SparkSession, root: str | None = None, enabled: bool = True):
        self.spark = spark
        self.enabled = enabled
        self._root = root
        self._made_root = False
        self._staged: list[DataFrame] = []

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = os.path.join(checkpoint_dir(self.spark), f"payerlake-{uuid.uuid4().hex[:12]}")
            self._made_root = True
        return self._root

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def __call__(self, name: str, df: DataFrame) -> DataFrame:
        if not self.enabled:
            return df
        path = self.path(name)
        df.write.mode("overwrite").parquet(path)
        staged = self.spark.read.parquet(path)
        self._staged.append(staged)
        return staged

    def once(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` as a written table: itself if it was read back from here, else written now."""
        return df if any(df is staged for staged in self._staged) else self(f"final-{name}", df)

    def discard(self) -> None:
        """Delete the folder of intermediates, if this object chose and made it."""
        if self._made_root:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._root)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
            self._root, self._made_root, self._staged = None, False, []
