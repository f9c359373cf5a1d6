"""Which of several stored versions of something is the current one.

Each switch appends one line to ``<root>/_current`` and leaves earlier ones alone.  A switch
that is interrupted leaves the version before it current; no moment has none.  A line can
also say which warehouse build the version is, which delivery gave it and from which stored
sessions it was made, so that these change together.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_LINE = "seq long, path string, build long, delivery string, sessions string"


def switches(spark: SparkSession, root: str) -> DataFrame | None:
    """Every switch under ``root``; None if there never was one."""
    try:
        return spark.read.schema(_LINE).json(os.path.join(root, "_current"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def newest_switch(spark: SparkSession, root: str) -> Row | None:
    found = switches(spark, root)
    return None if found is None else found.orderBy(F.desc("seq"), F.desc("path")).first()


def current_version(spark: SparkSession, root: str) -> str | None:
    """The path last switched to under ``root``; None if nothing was ever stored there."""
    newest = newest_switch(spark, root)
    return newest.path if newest else None


def switch_version(spark: SparkSession, root: str, path: str, build: int | None = None, delivery: str | None = None, sessions: str | None = None) -> None:
    """Make ``path``, which is completely written, the current version under ``root``."""
    newest = newest_switch(spark, root)
    line = spark.createDataFrame([((newest.seq or 0) + 1 if newest else 1, path, build, delivery, sessions)], _LINE)
    line.coalesce(1).write.mode("append").json(os.path.join(root, "_current"))
