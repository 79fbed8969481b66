"""Readers for the raw feeds and for the job artifacts.

The five operational feeds (on-time records, carrier codes, airport listing,
airport coordinates and station weather), the aircraft register and the
prepared model tables are read by name from a folder that holds one Parquet
dataset per feed. A headed-CSV reader covers the same feeds when they arrive
as exported text files.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightops.sources import versions

FEEDS = (
    "ontime_reporting",
    "carrier_decode",
    "airport_list",
    "airport_coords",
    "station_weather",
    "aircraft",
    "model_train",
    "model_test",
    "scenario_requests",
    "rotation_reporting",
    "passenger_traffic",
    "carrier_staff",
)


def feed_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw feed as stored: Parquet, header names kept."""
    return spark.read.parquet(feed_path(folder, name))


# Spark types of the on-time feed's columns, by header name.
ONTIME_TYPES = {
    "MONTH": "int", "DAY_OF_MONTH": "int", "DAY_OF_WEEK": "int",
    "OP_UNIQUE_CARRIER": "string", "TAIL_NUM": "string", "OP_CARRIER_FL_NUM": "int",
    "ORIGIN_AIRPORT_ID": "int", "ORIGIN": "string", "ORIGIN_CITY_NAME": "string",
    "DEST_AIRPORT_ID": "int", "DEST": "string", "DEST_CITY_NAME": "string",
    "CRS_DEP_TIME": "int", "DEP_TIME": "int", "DEP_DELAY_NEW": "double", "DEP_DEL15": "double",
    "DEP_TIME_BLK": "string", "CRS_ARR_TIME": "int", "ARR_TIME": "int", "ARR_DELAY_NEW": "double",
    "ARR_TIME_BLK": "string", "CANCELLED": "double", "CANCELLATION_CODE": "string",
    "CRS_ELAPSED_TIME": "double", "ACTUAL_ELAPSED_TIME": "double", "DISTANCE": "double",
    "DISTANCE_GROUP": "int", "CARRIER_DELAY": "double", "WEATHER_DELAY": "double",
    "NAS_DELAY": "double", "SECURITY_DELAY": "double", "LATE_AIRCRAFT_DELAY": "double",
    "UNNAMED_32": "string",
}

# The same, as a DDL schema string for readers that need a declared schema.
ONTIME_SCHEMA = ", ".join(f"{name} {t}" for name, t in ONTIME_TYPES.items())


# Spark types of the five operational feeds that also arrive as CSV files.
CSV_FEEDS = {
    "ontime_reporting": ONTIME_TYPES,
    "carrier_decode": {"AIRLINE_ID": "int", "OP_UNIQUE_CARRIER": "string", "CARRIER_NAME": "string"},
    "airport_list": {"ORIGIN_AIRPORT_ID": "int", "DISPLAY_AIRPORT_NAME": "string", "ORIGIN_CITY_NAME": "string",
                     "NAME": "string"},
    "airport_coords": {"ORIGIN_AIRPORT_SEQ_ID": "int", "ORIGIN_AIRPORT_ID": "int", "ORIGIN": "string",
                       "LATITUDE": "double", "LONGITUDE": "double"},
    "station_weather": {"STATION": "string", "NAME": "string", "DATE": "string", "AWND": "double", "PRCP": "double",
                        "SNOW": "double", "SNWD": "double", "TMAX": "double"},
}


def _files_by_header(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files of a folder, grouped by the columns that their first line names."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/*.csv")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in fs.globStatus(pattern) or []:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(file.getPath()), "UTF-8"))
        try:
            first = reader.readLine()
        finally:
            reader.close()
        if first:
            groups.setdefault(tuple(next(csv.reader([first]))), []).append(file.getPath().toString())
    return groups


def read_csv_records(spark: SparkSession, folder: str, types: dict[str, str]) -> DataFrame:
    """Headed CSV files as typed columns, by name in whatever order each file has them.

    Only an empty field is NULL; all other text stays as it is, with blanks, quotes and line breaks. For a
    line whose values don't fit the types, ``set_aside`` holds its text; it is NULL for all others.
    """
    options = dict(header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnPruning=False,
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, columnNameOfCorruptRecord="set_aside")
    schema = ", ".join(f"`{c}` {t}" for c, t in types.items()) + ", set_aside string"
    out = spark.createDataFrame([], schema)
    for columns, files in _files_by_header(spark, folder).items():
        declared = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in columns) + ", set_aside string"
        part = spark.read.options(**options).schema(declared).csv(files)
        out = out.unionByName(part.select("set_aside", *[c for c in columns if c in types]), allowMissingColumns=True)
    return out.select("set_aside", *[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in types.items()])


def land_csv_feed(spark: SparkSession, folder: str, feed: str, landing: str) -> None:
    """Parse a feed's CSV files once and keep its records, and the lines that don't fit, below ``landing``."""
    records = read_csv_records(spark, folder, CSV_FEEDS[feed])
    records.withColumn("fits", F.col("set_aside").isNull().cast("string")).write.partitionBy("fits").parquet(f"{landing}/{feed}")


def _landed(spark: SparkSession, landing: str, feed: str, fits: bool) -> DataFrame:
    schema = ", ".join(["set_aside string", *[f"{c} {t}" for c, t in CSV_FEEDS[feed].items()], "fits string"])
    return spark.read.schema(schema).parquet(f"{landing}/{feed}").where(F.col("fits") == str(fits).lower())


def read_landed_feed(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """The records of a landed CSV feed."""
    return _landed(spark, landing, feed, True).drop("set_aside", "fits")


def lines_set_aside(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """The text of the lines of a landed CSV feed whose values don't fit the declared types."""
    return _landed(spark, landing, feed, False).select("set_aside")


def write_artifact(df: DataFrame, path: str) -> None:
    """Save a small artifact table (rates, vocabularies, metrics) as JSON lines.

    It replaces the last one in one step; frames that read that one still can.
    """
    version = versions.new_version(df.sparkSession, path)
    df.write.json(f"{path}/data/version={version}")
    versions.switch(df.sparkSession, path, version, {"data": [f"{path}/data/version={version}"]})


def read_artifact(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read the newest artifact written by ``write_artifact`` with its declared schema."""
    return spark.read.schema(schema).json(versions.current(spark, path)["data"])


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether an artifact has been written to ``path`` to its end."""
    return bool(versions.current(spark, path))


def feed_stamp(spark: SparkSession, folder: str, *names: str) -> str:
    """Changes whenever the files of these feeds do, so that what was derived from them can be told from stale results."""
    files = spark.read.format("binaryFile").load([feed_path(folder, name) for name in names])
    stamp = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
    return f"{int(stamp or 0) % (1 << 64):016x}"


def read_jdbc(spark: SparkSession, url: str, table: str, properties=None, partition_column=None,
              lower_bound=None, upper_bound=None, num_partitions=None) -> DataFrame:
    """Read a database table; with a partition column, in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties=None, batch_size: int = 5000,
               truncate: bool = True) -> None:
    """Replace a database table's rows with ``df``, inserting in batches.

    ``truncate`` keeps the existing table definition and empties it instead
    of dropping it.
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).option("truncate", str(truncate).lower()))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


# Declared schema of the what-if scoring request log.
SCENARIO_SCHEMA = (
    "request_id bigint, requested_at timestamp, received_at timestamp, carrier_name string, "
    "departing_airport string, previous_airport string, dep_time_blk string, month int, day_of_week int, "
    "plane_age double, number_of_seats int, segment_number int, distance_group int, "
    "prcp double, snow double, snwd double, tmax double, awnd double"
)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whichever file system it names."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def stream_landing(spark: SparkSession, folder: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter a file stream watches for feed ``name``.

    A feed stored as a folder of files is watched as that folder. A feed
    stored as a single file is watched through its parent folder, restricted
    to that file name, because a file stream source needs a folder.
    """
    path = feed_path(folder, name)
    if is_directory(spark, path):
        return path, None
    return folder.rstrip("/"), path.rsplit("/", 1)[-1]
