"""Intermediate tables in the shared checkpoint folder.

Writing a table and reading it back cuts the lineage, so a lost executor costs a few tasks and
not the whole job, and lets later steps read only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.session import fresh_dir

#: Lets Spark remove a job's shuffle files when it ends, not when the JVM happens to collect garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Spool:
    """Tables written by one run of an operator; ``drop`` removes one that is no longer read."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = fresh_dir(spark, "llm", name)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str, **options: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back."""
        path = f"{self.root}/{name}"
        before = self.spark.conf.get(CLEAN_UP, None)
        self.spark.conf.set(CLEAN_UP, "true")
        try:
            df.write.options(compression="zstd", **options).parquet(path)
        finally:
            if before is None:
                self.spark.conf.unset(CLEAN_UP)
            else:
                self.spark.conf.set(CLEAN_UP, before)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this object wrote."""
        path = f"{self.root}/{name}"
        if path in self._written:
            hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
            self._written.discard(path)
