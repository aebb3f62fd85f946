"""Writing results and table snapshots so that reruns and restarts are safe.

Jobs never remove or overwrite anything. Every write goes to a new attempt
folder, ``<path>/_attempt-<time>-<id>``, in one Spark job; Spark's output
committer writes ``_SUCCESS`` only when every task has committed, so an
attempt without it was interrupted and is ignored. Readers take the newest
complete attempt (``resolve``), a plain Parquet folder with the result's own
columns. Names that start with an underscore and hold no ``=`` are hidden from
Spark's file listing, so reading ``<path>`` itself never mixes attempts; old
attempts are left for the operator's retention policy.

A table kept by a job is a folder of snapshots, ``<root>/snapshot-<id>``,
each published like a result; the current table is the snapshot completed
last. Snapshot ids come from the inputs, so a rerun with the same inputs
finds its snapshot complete and writes nothing.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT = "snapshot-"
ATTEMPT = "_attempt-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _has_success(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def children(spark: SparkSession, path: str) -> list:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), st.getPath().toString()) for st in fs.listStatus(p) if st.isDirectory()]


def resolve(spark: SparkSession, path: str):
    """The newest complete attempt written under ``path``, or None."""
    done = [(name, full) for name, full in children(spark, path) if name.startswith(ATTEMPT) and _has_success(spark, full)]
    return max(done)[1] if done else None


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a complete attempt exists under ``path``."""
    return resolve(spark, path) is not None


def new_attempt(path: str) -> str:
    """The folder of a new attempt under ``path``; later ones sort behind it."""
    return f"{path.rstrip('/')}/{ATTEMPT}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


def publish(df: DataFrame, path: str, partition_by=()) -> str:
    """Write ``df`` as a new attempt under ``path``; returns the attempt's folder."""
    target = new_attempt(path)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    fs, qp, _ = _fs(df.sparkSession, target)
    return fs.makeQualified(qp).toString()


def write_result(df: DataFrame, path: str, partition_by=()) -> str:
    """Publish a derived result under ``path``; a rerun publishes a newer attempt."""
    return publish(df, path, partition_by)


def read_result(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The newest complete attempt of a result (in ``schema``'s column order when given)."""
    found = resolve(spark, path)
    if found is None:
        raise FileNotFoundError(f"no complete result under {path}")
    return read_folder(spark, found, schema)


def read_folder(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """One written folder; with ``schema``, its types (partition columns included) and order."""
    if schema is None:
        return spark.read.parquet(folder)
    return spark.read.schema(schema).parquet(folder).select(*[f"`{n}`" for n in schema.fieldNames()])


def snapshot_path(root: str, snapshot_id) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOT}{snapshot_id}"


def _complete_snapshots(spark: SparkSession, root: str) -> list:
    """(attempt folder, snapshot id) of every complete snapshot under ``root``."""
    found = []
    for name, full in children(spark, root):
        if name.startswith(SNAPSHOT):
            attempt = resolve(spark, full)
            if attempt is not None:
                found.append((attempt, name[len(SNAPSHOT):]))
    return found


def snapshots(spark: SparkSession, root: str) -> list:
    """Ids of the complete snapshots of a table, oldest first."""
    ordered = sorted(_complete_snapshots(spark, root), key=lambda x: x[0].rsplit("/", 1)[-1])
    return [sid for _, sid in ordered]


def write_snapshot(df: DataFrame, root: str, snapshot_id, partition_by=()) -> str:
    """Publish snapshot ``snapshot_id`` unless it is complete; returns its data folder."""
    spark = df.sparkSession
    path = snapshot_path(root, snapshot_id)
    found = resolve(spark, path)
    return found if found is not None else publish(df, path, partition_by)


def snapshot_data(spark: SparkSession, root: str, snapshot_id) -> str:
    """The data folder of a complete snapshot."""
    return resolve(spark, snapshot_path(root, snapshot_id))
