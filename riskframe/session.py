"""Session helpers: the shared work folder and input fingerprints."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and models below it, so every executor can read them.
    Only a local-mode session without the setting gets a folder of its own.
    """
    jsc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if not jsc_dir.isDefined():
            spark.sparkContext.setCheckpointDir(conf_dir)
        # The folder itself, not the random one that each session gets below it: a later session
        # finds the finished stages of an earlier one.
        return conf_dir
    if jsc_dir.isDefined():
        return jsc_dir.get()
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    local_dir = tempfile.mkdtemp(prefix="riskframe-ckpt-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint root."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "riskframe", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared checkpoint root."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def path_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the listed inputs' names, sizes and modification times.

    It keys resumable job folders: the same inputs map to the same folder, changed inputs to
    a new one.  Only file-system metadata is read.
    """
    jvm = spark.sparkContext._jvm
    hconf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    for p in sorted(paths):
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(hconf)
        if not fs.exists(hpath):
            digest.update(f"{p}:missing".encode())
            continue
        status = fs.getFileStatus(hpath)
        if status.isDirectory():
            it = fs.listFiles(hpath, True)
            while it.hasNext():
                s = it.next()
                digest.update(f"{s.getPath()}:{s.getLen()}:{s.getModificationTime()}".encode())
        else:
            digest.update(f"{p}:{status.getLen()}:{status.getModificationTime()}".encode())
    return digest.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Put the complete folder ``staged`` at ``path``; what lies there moves aside, to ``<path>.replaced-<id>``."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        fs.rename(target, jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}"))
    if not fs.rename(source, target):
        raise OSError(f"could not move {staged} to {path}")


def write_parts(df: DataFrame, column: str, path: str, most: int = 16) -> None:
    """Write ``df`` as Parquet, replacing what is there, with a folder per value of ``column``.

    Up to ``most`` values, a task keeps a file open for each of them.  Otherwise Spark sorts all rows by
    the column first, which spills them to disk where a task's memory is small.
    """
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name, None)
    conf.set(name, str(most))
    try:
        df.write.mode("overwrite").partitionBy(column).parquet(path)
    finally:
        if before is None:
            conf.unset(name)
        else:
            conf.set(name, before)


def table_path(root: str, table: str) -> str:
    """Location of one input table below a data folder."""
    return os.path.join(root, f"{table}.parquet")
