"""Intermediate tables as Parquet, for the corpus operators."""

from kettlebell.operators.materialize import stored

__all__ = ["stored"]
