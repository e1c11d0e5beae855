"""Raw table scans with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderstar.schemas import RAW_SCHEMAS


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables; tables in
    another format (such as Delta) are folders named after the table."""
    return os.path.join(folder, f"{name}.parquet" if fmt == "parquet" else name)


def declared_schema(file_schema: T.StructType, declared: T.StructType) -> T.StructType:
    """The file's columns in file order, typed as declared where a type is declared."""
    by_name = {f.name: f for f in declared.fields}
    return T.StructType([by_name.get(f.name, f) for f in file_schema.fields])


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw table with its declared schema, without inferring the stored one.

    A declared column the table lacks reads as NULL; validation (``read_stored``)
    is where missing columns are reported.  ``fmt`` is any format Spark reads
    (``delta`` where that connector is installed).
    """
    path = table_path(folder, name, fmt)
    declared = RAW_SCHEMAS.get(name)
    if declared is None or fmt != "parquet":
        df = spark.read.format(fmt).load(path)
        return df if declared is None else df.select(*[df[f.name].cast(f.dataType) for f in declared.fields])
    return spark.read.schema(declared).parquet(path)


def read_stored(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw table as stored: the file's columns in file order, typed as declared
    where a type is declared, so a copy keeps every column and a missing one shows."""
    path = table_path(folder, name, fmt)
    declared = RAW_SCHEMAS.get(name)
    if fmt != "parquet":
        df = spark.read.format(fmt).load(path)
        if declared is None:
            return df
        types = {f.name: f.dataType for f in declared.fields}
        return df.select(*[df[c].cast(types[c]) if c in types else df[c] for c in df.columns])
    if declared is None:
        return spark.read.parquet(path)
    file_schema = spark.read.parquet(path).schema
    return spark.read.schema(declared_schema(file_schema, declared)).parquet(path)


def read_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three raw tables of a folder, by name."""
    from orderstar.schemas import RAW_TABLES

    return {name: read_table(spark, folder, name) for name in RAW_TABLES}
