"""Datasets that change together: written aside, then switched over in one step.

Below a base folder, each dataset has a folder per version: ``<base>/<dataset>/version=<n>``. A short list,
written last, says which folders make up the current state. Readers go by the newest complete list, so a
run that fails leaves what they see as it was. Older versions stay for frames that still read them, until
the storage's own retention removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATE = "dataset string, folders array<string>"
FILE_ROWS = 5_000_000  # rows in a file of a partitioned dataset, at most


def _complete_states(spark: SparkSession, base: str) -> list[int]:
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/state/*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(int(f.getPath().getParent().getName()) for f in found or [])


def new_version(spark: SparkSession, base: str) -> int:
    """A version number above all that have been started, complete or not."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{base}/*/version=*")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    started = [int(f.getPath().getName().split("=")[1]) for f in found or []]
    return max([0, *started, *_complete_states(spark, base)]) + 1


def current(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """The folders of each dataset in the current state; empty before the first one."""
    states = _complete_states(spark, base)
    if not states:
        return {}
    rows = spark.read.schema(STATE).json(f"{base}/state/{states[-1]}").collect()
    return {r["dataset"]: r["folders"] for r in rows}


def switch(spark: SparkSession, base: str, version: int, folders: dict[str, list[str]]) -> None:
    """Make these folders the current state. Two runs that claim one version can't both succeed."""
    spark.createDataFrame(list(folders.items()), STATE).coalesce(1).write.json(f"{base}/state/{version}")


def write_version(frame: DataFrame, base: str, dataset: str, version: int, by: str | None = None) -> list[str]:
    """Write a dataset aside and return its folders: one, or one per value of the column ``by``."""
    folder = f"{base}/{dataset}/version={version}"
    if by is None:
        frame.write.parquet(folder)
        return [folder]
    frame.write.partitionBy(by).option("maxRecordsPerFile", FILE_ROWS).parquet(folder)
    pattern = frame.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{by}=*")
    found = pattern.getFileSystem(frame.sparkSession.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [f"{folder}/{f.getPath().getName()}" for f in found] or [folder]


def read_current(spark: SparkSession, base: str, dataset: str) -> DataFrame:
    """A dataset as of the current state; later switches don't change what the frame reads."""
    return read_folders(spark, base, dataset, current(spark, base)[dataset])


def read_folders(spark: SparkSession, base: str, dataset: str, folders: list[str], schema: str | None = None) -> DataFrame:
    """The rows in these folders; with a ``schema``, folders without files are an empty table."""
    reader = spark.read.option("basePath", f"{base}/{dataset}")
    return (reader.schema(schema) if schema else reader).parquet(*folders).drop("version")
