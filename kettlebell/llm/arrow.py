"""Small helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def numbers(column: pa.Array) -> np.ndarray:
    """A numeric column as an array; a list column becomes one row of a matrix each."""
    if isinstance(column, (pa.ListArray, pa.LargeListArray)):
        flat = column.flatten().to_numpy(zero_copy_only=False)
        return flat.reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Column arrays of each run of equal ``key`` values, also where a run spans batches.

    The caller has sorted the rows by ``key`` and bounded the length of a run.
    """
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {name: numbers(batch.column(i)) for i, name in enumerate(batch.schema.names)}
        if held is not None:
            new = {name: np.concatenate([held[name], new[name]]) for name in new}
        values = new[key]
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()]
        for start, stop in zip(edges, edges[1:]):
            yield {name: a[start:stop] for name, a in new.items()}
        held = {name: a[edges[-1] :] for name, a in new.items()}
    if held is not None:
        yield held


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound what a step holds at once.

    Spark sends up to 10,000 texts in a batch; as Python objects these take far more room
    than as Arrow columns.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
