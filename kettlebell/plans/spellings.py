"""Which standard name a delivered text spells.

A text spells a name if both are the same once compatibility characters (such as full-width
letters) are plain, accents are dropped, outer white space is gone and case is ignored.
Abbreviations and other languages spell nothing.  Each distinct text is worked out once.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kettlebell.operators.joins import bounded_broadcast

GENDERS = ("Male", "Female")


def _plain(text: str) -> str:
    letters = unicodedata.normalize("NFKD", text)
    return "".join(c for c in letters if not unicodedata.combining(c)).strip().casefold()


def plain(texts: Column) -> Column:
    @F.pandas_udf("string")
    def convert(column: pd.Series) -> pd.Series:
        return column.map(_plain, na_action="ignore")

    return convert(texts)


def spellings(export: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """``(raw_value, standard_value, rows)`` of each distinct text in ``column``.

    ``names`` has one column of standard names.  A text equal to a name gives that name;
    one that spells none or several gives null.
    """
    name = names.columns[0]
    texts = export.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
    known = names.where(F.col(name).isNotNull()).select(F.col(name).alias("name")).distinct()
    spelt = known.groupBy(plain(F.col("name")).alias("plain")).agg(F.min("name").alias("spelt"), F.count(F.lit(1)).alias("meanings"))
    found = texts.withColumn("plain", plain(F.col("raw_value"))).join(F.broadcast(spelt.where("meanings = 1")), "plain", "left")
    exact = found.join(F.broadcast(known), F.col("raw_value") == F.col("name"), "left")
    return exact.select("raw_value", F.coalesce("name", "spelt").alias("standard_value"), "rows")


def standardised(export: DataFrame, found: dict[str, DataFrame]) -> DataFrame:
    """``export`` with the standard name in place of every text that spells one.

    ``found`` holds the ``spellings`` of each column to change; all else stays as it is.
    Half of all rows may share one text, so they are not dealt out by it.
    """

    def replaced(df: DataFrame, column: str) -> DataFrame:
        better = found[column].where("standard_value != raw_value").select(F.col("raw_value").alias(column), "standard_value")
        return df.join(bounded_broadcast(better), column, "left").withColumn(column, F.coalesce("standard_value", column)).drop("standard_value")

    return reduce(replaced, found, export).select(*export.columns)
