"""The shared folder that jobs write intermediate data to.

Every executor must be able to read what another one wrote, so the folder is
``spark.checkpoint.dir`` or, where a session leaves that unset, a folder
under the warehouse. Nothing here changes a Spark setting.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (d or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shared").rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output under the shared directory."""
    return "/".join([shared_dir(spark), "crease", *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and cut its lineage.

    For derived inputs that are read several times: later passes read Parquet
    files with exact sizes and column pruning instead of computing ``df``
    again, and a lost executor recomputes nothing upstream.
    """
    spark = df.sparkSession
    path = job_dir(spark, "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
