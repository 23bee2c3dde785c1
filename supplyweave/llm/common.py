"""Helpers shared by the corpus operators."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplyweave.session import lineage_dir

#: Most bits of a filter that tasks hold.  A full filter lets more through; what follows it stays exact.
FILTER_BITS = 1 << 28


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared lineage directory and read it back.

    The result no longer depends on the tasks that made it, so a lost executor
    costs at most a re-read of the files.
    """
    path = f"{lineage_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``: Spark's own can hold thousands of long texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def release_memory() -> None:
    """Give memory that is free back to the system.

    A Python worker outlives its tasks, and an executor keeps several.  What an
    idle one holds on to is missing where the next step runs.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # that of arrays outside Arrow, too


def map_in_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with a function that leaves no memory behind in the Python worker."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    return df.mapInArrow(run, schema)


def map_batches(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch] | pa.RecordBatch],
    schema: str,
    rows: int = 512,
) -> DataFrame:
    """``df.mapInArrow`` in slices of at most ``rows`` rows, which bound what a Python worker keeps in memory at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, rows):
            out = function(batch)
            if isinstance(out, pa.RecordBatch):
                yield out
            else:
                yield from out

    return map_in_arrow(df, run, schema)


def row_key(*columns: str) -> Column:
    """Two independent 64-bit hashes of a row's values: the same row always has the same key.

    Unlike a generated row number, this key survives recomputation on another
    executor.  Rows that are equal in all ``columns`` share it.
    """
    return F.struct(
        F.xxhash64(F.lit(1), *columns).alias("a"),
        F.xxhash64(F.lit(2), *columns).alias("b"),
    )


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``index`` (from 0 without gaps, in ``order``) and ``total`` (rows) within each value of ``group``.

    The rows are sorted into ranges, so a group of any size is spread over many
    tasks: a row's number is its place within its range plus the rows of the
    group in earlier ranges.  ``group`` must not be null.  Rows equal in
    ``order`` are numbered in any order.
    """
    placed = stash(rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    whole = Window.partitionBy(group)
    upto = F.sum("_rows").over(whole.orderBy("_range"))
    ranges = placed.groupBy(group, "_range").agg(F.count("*").alias("_rows"))
    ranges = ranges.select(group, "_range", (upto - F.col("_rows")).alias("_before"), F.sum("_rows").over(whole).alias("total"))
    place = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order))
    joined = placed.withColumn("_place", place).join(ranges, [group, "_range"])
    return joined.select(*rows.columns, (F.col("_before") + F.col("_place") - 1).alias("index"), "total")


class Filter:
    """Tells which numbers may be in the column ``code`` of a table: never wrong on those that are."""

    def __init__(self, table: DataFrame) -> None:
        wanted = 256 * max(table.count(), 256)
        self.bits = min(FILTER_BITS, 1 << (wanted - 1).bit_length())
        slots = F.array(F.col("code").bitwiseAND(self.bits - 1), F.shiftrightunsigned("code", 32).bitwiseAND(self.bits - 1))
        cells = table.select(F.explode(slots).alias("slot")).groupBy(F.shiftright("slot", 6).alias("cell"))
        rows = cells.agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("set")).toPandas()
        self.cells = np.zeros(self.bits // 64, dtype=np.int64)
        self.cells[rows["cell"].to_numpy(np.int64)] = rows["set"].to_numpy(np.int64)

    def _set(self, slots: np.ndarray) -> np.ndarray:
        slots = (slots & np.uint64(self.bits - 1)).astype(np.int64)
        return self.cells[slots >> 6] >> (slots & 63) & 1 > 0

    def places(self, codes: np.ndarray) -> np.ndarray:
        first = np.flatnonzero(self._set(codes))
        return first[self._set(codes[first] >> np.uint64(32))]

    def table(self, spark: SparkSession) -> DataFrame:
        """The filter as one row, for :meth:`holds`."""
        return spark.createDataFrame(pa.table({"cells": pa.array([self.cells])}))

    def holds(self, cells: Column, code: Column) -> Column:
        """Whether ``code`` may be in the table, as a condition on the ``cells`` of :meth:`table`."""

        def is_set(slot: Column) -> Column:
            cell = F.get(cells, F.shiftright(slot, 6).cast("int"))
            return F.call_function("getbit", cell, slot.bitwiseAND(63).cast("int")) == 1

        return is_set(code.bitwiseAND(self.bits - 1)) & is_set(F.shiftrightunsigned(code, 32).bitwiseAND(self.bits - 1))


def having(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``ids``: a left semi join that leaves long rows where they are.

    A filter of the ids picks likely rows in place.  The few ids that pass it by
    chance are looked up exactly, among ids alone, and their rows taken out.
    Spark itself applies the filter, so a step that goes on in Python needs one
    Python worker for each task, not a second one for the rows it gets.
    """
    likely = Filter(ids.select(F.xxhash64(key).alias("code")))
    table = F.broadcast(likely.table(rows.sparkSession))

    def pick(source: DataFrame) -> DataFrame:
        return source.where(F.col(key).isNotNull()).join(table, likely.holds(table["cells"], F.xxhash64(key)), "left_semi")

    wrong = stash(pick(rows.select(key)).distinct().join(ids, key, "left_anti"), "false-matches")
    return pick(rows).join(wrong, key, "left_anti")
