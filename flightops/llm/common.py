"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightops.plans.workspace import shared_root

MASK_BITS = 1 << 23
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the session's shared folder; every call gives another one."""
    return f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    This cuts the lineage: what follows reads files that survive the loss of any executor, and
    nothing above is computed twice.
    """
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def words_of(text: str | None) -> list[bytes]:
    """The runs of characters other than ASCII white space, in UTF-8, with ASCII letters in lower case.

    Both methods of bytes know ASCII only, and so leave other letters and other white space alone.
    """
    return (text or "").encode().lower().split()


def fold(key: str, folds: int) -> Column:
    """Fold number of a row, from the CRC-32 of its key written as text; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def numbered(frame: DataFrame, group: list[str], order: list[str], name: str) -> DataFrame:
    """``frame`` plus ``position``, each row's number from 0 within its group, and ``total``, the rows of the group.

    Nulls come first and form a group of their own. Rows are sorted by range and counted per task, so a
    group of any size is spread over as many tasks as it needs. ``frame`` is read twice.
    """
    keys = [f"_group_{i}" for i in range(len(group))]
    sorted_rows = frame.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = stored(sorted_rows.select("*", F.spark_partition_id().alias("_part"), row.alias("_row")), name)
    runs = placed.groupBy("_part", *[F.col(g).alias(k) for g, k in zip(group, keys)]).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    all_runs = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("_n").over(all_runs.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = runs.select(F.col("_part").alias("_p"), *keys, (before - F.col("_first")).alias("_shift"), F.sum("_n").over(all_runs).alias("total"))
    same = F.col("_part") == F.col("_p")
    for g, k in zip(group, keys):
        same &= F.col(g).eqNullSafe(F.col(k))
    return placed.join(shifts, same).select(*frame.columns, (F.col("_row") + F.col("_shift")).alias("position"), "total")


def maybe_in(wanted: DataFrame) -> Callable[[Column], Column]:
    """A test of ids that holds for all in ``wanted`` and few others, so that most other texts need not move.

    It reads a bit mask of fixed size. The more ids there are, the more others pass; the join that
    follows is exact in any case.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(MASK_BITS))
    bit = place("id") + 1  # these functions count from one
    parts = wanted.groupBy(F.bitmap_bucket_number(bit).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    mask = np.zeros(MASK_BITS // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        first = 4096 * (row.n - 1)
        mask[first : first + 4096] = np.frombuffer(row.bits, dtype=np.uint8)

    @F.pandas_udf("boolean")
    def maybe(places: pd.Series) -> pd.Series:
        at = places.to_numpy(dtype=np.int64)
        return pd.Series((mask[at >> 3] >> (at & 7) & 1).astype(bool))

    return lambda column: maybe(place(column))


def texts_of(docs: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """The columns of ``wanted``, which holds distinct ids, and the text of each id."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return texts.where(maybe_in(wanted)("id")).join(wanted, "id").dropDuplicates(["id"])
