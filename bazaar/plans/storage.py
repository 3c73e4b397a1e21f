"""Where jobs write their tables, and how a finished table is recognised.

Jobs write under one shared root: the folder the session names in ``spark.checkpoint.dir``, unless
the caller passes an explicit ``output``. Only a session on one machine falls back to its warehouse
folder, which is a local path by default and so would scatter a cluster's files. Each input location gets its own sub-folder, so two datasets never mix. A
table counts as finished only when Spark's job commit has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for written tables; an error on a cluster that names none."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to shared storage, or pass output")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def input_state(spark: SparkSession, location: str) -> str:
    """A digest of the files stored under ``location``: their paths, sizes and times of change."""
    fs, root = _fs_path(spark, location)
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath()}|{status.getLen()}|{status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode("utf-8")).hexdigest()[:16]


def output_root(spark: SparkSession, location: str, output: str | None, job: str) -> str:
    """``output`` if given, else ``<shared root>/bazaar/<job>/<key>``.

    The key hashes the input location and the library version, so a new version never resumes
    from, or returns, tables that an older version wrote.
    """
    if output:
        return output.rstrip("/")
    from bazaar import __version__

    key = hashlib.sha1(f"{location}|{__version__}".encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/bazaar/{job}/{key}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_finished(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` was completely written (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Path of the newest finished version ``v=<number>`` of a table, numbered under ``before`` if given."""
    numbers = sorted((int(n.split("=", 1)[1]) for n in list_dirs(spark, table) if n.startswith("v=")), reverse=True)
    for v in numbers:
        if (before is None or v < before) and is_finished(spark, f"{table}/v={v}"):
            return f"{table}/v={v}"
    return None


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete the table at ``path``. Only for tables that the caller wrote in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier version of the same table."""
    df.write.mode("overwrite").parquet(path)


def row_count(spark: SparkSession, name: str, path: str, label: str = "result") -> DataFrame:
    """One row (``label`` = name, rows) counted from the written table, lazily."""
    from pyspark.sql import functions as F

    return spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")
