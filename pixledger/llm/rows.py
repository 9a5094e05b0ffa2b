"""Run Python functions over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows whose results are held at once; long texts make each of them large.
ROWS_AT_ONCE = 256


#: Applications that have this library, with the driver's folder from which Spark serves it.
_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def ship_library(spark: SparkSession) -> None:
    """Hand this library to the executors, once per application, so that it needn't be installed there."""
    folder, app = Path(__file__).resolve().parents[1], spark.sparkContext.applicationId
    if app not in _shipped and folder.is_dir():  # else it came as an archive, which executors have
        _shipped[app] = made = tempfile.TemporaryDirectory(prefix="library-")
        spark.sparkContext.addPyFile(shutil.make_archive(f"{made.name}/{folder.name}", "zip", folder.parent, folder.name))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``df.mapInArrow`` with this library at hand on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(run, schema)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def broadcast_if_small(df: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """``df``, a table of a few short columns, marked for broadcast if counting finds it small enough."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def map_values(df: DataFrame, start: Callable[[], Callable[[Any], tuple]], fields: str) -> DataFrame:
    """One row per row of the two-column ``df``: its first column and ``fields``.

    ``start()`` runs once per task and returns the function that turns a value
    of the second column (which may be null) into the values of ``fields``, a
    DDL column list.
    """
    schema = T.StructType([df.schema[0], *T.StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = zip(*(work(value.as_py()) for value in part.column(1)), strict=True)
                values = [pa.array(v, kind.type) for v, kind in zip(made, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(arrow[0].type), *values], schema=arrow)

    return map_batches(df, run, schema)
