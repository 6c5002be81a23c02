"""Written steps of one run, in a folder that every executor reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docketlink.sources.sinks import shared_work_dir, write_and_reload


class Workspace:
    """Tables of this run. A written step cuts the lineage and survives lost executors."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self.folder = shared_work_dir(spark, label)
        self._own: set[str] = set()

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` and read them back."""
        self._own.add(name)
        return write_and_reload(rows, f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and no later step reads."""
        jvm = self._spark.sparkContext._jvm
        for name in names:
            self._own.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
