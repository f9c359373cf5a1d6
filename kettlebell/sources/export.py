"""Reading the session export and the catalogues with their declared schemas.

A file whose columns or types differ from the declaration is an error, never a silent
cast: the footer schema of every file is compared before the typed read.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kettlebell.schema import CATALOGUES, EXPORT, Catalogues


class SchemaMismatch(ValueError):
    """Raised when stored data does not have the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a delivery folder (one Parquet file per table)."""
    return os.path.join(folder, f"{name}.parquet")


def _check(found: T.StructType, declared: T.StructType, what: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{what}: expected {want}, found {got}")


def _check_files(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Compare the schema of each Parquet file under ``path``; only footers are read."""
    whole = spark.read.parquet(path)
    _check(whole.schema, schema, path)
    if len(whole.inputFiles()) > 1:
        files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").collect()]
        with ThreadPoolExecutor(16) as readers:
            for file, found in zip(files, readers.map(lambda f: spark.read.parquet(f).schema, files)):
                _check(found, schema, file)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` with ``schema``; fail if the schema of any stored file differs."""
    if fmt == "parquet":
        _check_files(spark, path, schema)
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("enforceSchema", False)
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}")


def read_session_export(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw session export, typed, with every row and value as delivered."""
    return read_typed(spark, path, EXPORT, fmt)


def read_catalogues(spark: SparkSession, folder: str) -> Catalogues:
    """The five catalogues from a delivery folder, each with its declared schema."""
    return Catalogues(**{name: read_typed(spark, table_path(folder, name), schema) for name, schema in CATALOGUES.items()})


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The export table ``workout_log`` of a delivery folder."""
    return read_session_export(spark, table_path(folder, "workout_log"))
