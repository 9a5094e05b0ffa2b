"""Typed access to the five source tables.

Every table is read under its declared schema (see ``pixledger.schemas``):
columns are selected by name and cast to the declared type, so a report never
depends on how a file or database happened to type a column. A missing column
or a type that cannot be cast raises before any job runs. Casting to the type
a column already has is a no-op, so filters and column pruning still reach
the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pixledger.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds an uncastable type."""


# Source types that may be cast to each declared target type without loss of
# meaning. Anything else is rejected rather than silently nulled.
_CASTABLE: dict[type, tuple[type, ...]] = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType),
    T.DecimalType: (T.DecimalType, T.LongType, T.IntegerType, T.ShortType, T.ByteType,
                    T.DoubleType, T.FloatType),
    T.TimestampNTZType: (T.TimestampNTZType, T.TimestampType, T.DateType),
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
}


def _loses_digits(source: T.DataType, declared: T.DataType) -> bool:
    """Whether a decimal type has more digits than the declared type can hold, before or after the point."""
    if not isinstance(source, T.DecimalType):
        return False
    whole, scale = (declared.precision - declared.scale, declared.scale) if isinstance(declared, T.DecimalType) else (38, 0)
    return source.scale > scale or source.precision - source.scale > whole


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select and cast ``df`` to ``schema``, failing on missing or odd columns."""
    present = {f.name.lower(): f for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            raise SchemaMismatch(f"{table}: missing column {field.name!r}")
        allowed = _CASTABLE.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(source.dataType, allowed) or _loses_digits(source.dataType, field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} has type {source.dataType.simpleString()}, "
                f"which does not cast without loss to {field.dataType.simpleString()}"
            )
        column = F.col(f"`{source.name}`")
        if source.dataType != field.dataType:
            column = column.cast(field.dataType)
        columns.append(column.alias(field.name))
    return df.select(*columns)


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` (file or folder) in ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table from ``folder`` under its declared schema.

    The stored schema is checked on every read, since the next export may differ.
    """
    return conform(spark.read.parquet(table_path(folder, name)), SOURCE_SCHEMAS[name], name)


class Sources:
    """The source tables as typed DataFrames.

    A table may be given as a function that opens it. It is called when the
    table is first used, so a report opens and checks only what it reads.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        self._tables = tables

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise ValueError(f"source table {name!r} was not given")
        if not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    merchants = property(lambda self: self.table("merchants"))
    balances = property(lambda self: self.table("balances"))
    charges = property(lambda self: self.table("charges"))
    withdrawals = property(lambda self: self.table("withdrawals"))
    charge_updates = property(lambda self: self.table("charge_updates"))

    def replace(self, **tables: DataFrame) -> "Sources":
        return Sources(**(self._tables | tables))


def read_parquet_sources(spark: SparkSession, folder: str) -> Sources:
    """All source tables stored as Parquet under ``folder``, each opened when it is first used."""
    return Sources(**{name: partial(read_table, spark, folder, name) for name in SOURCE_SCHEMAS})
