"""Shards of near-equal size from a k-d tree over document metadata.

Starting with one cell that holds all documents, a cell is split in two along its widest
dimension at the weighted median of document sizes, until each leaf reaches its target
bytes.  All cells of a level are split at once, by grouped sums that Spark computes.

The median is found on a 62-bit position: the dimension's value, then a hash of the text,
then a hash of the document.  Each pass sums sizes by the next 12 bits inside the slice
that holds the median, so a pass returns at most 4096 sums per cell, however many rows
there are, and a value that a third of the rows share is still cut in the right place.
Equal texts share their metadata and lie side by side; a cut moves to the nearer edge of
such a group, which is only split if it is larger than a whole shard.  Groups of copies that
hold more than ``heavy`` of a shard would unbalance the two sides of a cut that meets them,
so at each level they go to one end of the order or the other, and cuts fall between
small documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kettlebell.operators.materialize import materialize

VALUE_BITS, TEXT_BITS, ROW_BITS = 20, 22, 20
_STEPS = ((50, 12), (42, 8), (31, 11), (20, 11), (10, 10), (0, 10))


@dataclass
class Cell:
    """A node of the tree: rows with path ``path`` still to be dealt into ``leaves`` shards."""

    path: int
    leaves: int
    first: int
    weight: int = 0
    widest: int = 0
    below: int = 0
    prefix: int = 0
    options: list[tuple[int, int]] = field(default_factory=list)

    @property
    def goal(self) -> float:
        return self.weight * (self.leaves // 2) / self.leaves


def _choice(key: str, cases: dict[int, Column], other: Column) -> Column:
    out = None
    for value, result in cases.items():
        out = F.when(F.col(key) == value, result) if out is None else out.when(F.col(key) == value, result)
    return other if out is None else out.otherwise(other)


def assign_shards(rows: DataFrame, size_col: str, dimensions: list[str], text_hash: str, row_hash: str, shards: int, group_size: str | None = None, heavy: float = 0.01) -> DataFrame:
    """``rows`` with a ``shard`` from 0 to ``shards - 1`` whose sizes are near equal.

    ``dimensions`` are numeric columns; a null counts as their lowest value.  ``group_size``
    holds the size of all copies of a row's text together, or null for a text without copies.
    With fewer rows than shards some shards stay empty.
    """
    total, *span = rows.agg(F.sum(size_col), *[F.struct(F.min(d), F.max(d)) for d in dimensions]).first()
    is_heavy = F.coalesce(F.col(group_size) > F.lit(heavy * float(total or 0) / shards), F.lit(False)) if group_size else F.lit(False)
    top = (1 << VALUE_BITS) - 1
    scaled = []
    for i, (d, (low, high)) in enumerate(zip(dimensions, span)):
        width = float(high - low) if high is not None and high > low else 1.0
        scaled.append(F.coalesce(F.floor((F.col(d) - F.lit(low)) / F.lit(width) * F.lit(top)), F.lit(0)).cast("long").alias(f"_d{i}"))
    ties = F.shiftleft(F.col(text_hash).bitwiseAND(F.lit((1 << TEXT_BITS) - 1)), ROW_BITS).bitwiseOR(F.col(row_hash).bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
    held = rows.select("*", *scaled, ties.cast("long").alias("_ties"), F.lit(0).cast("long").alias("_cell"))
    cells, leaves, level = [Cell(0, shards, 0)], {}, 0
    while cells:
        split = {c.path: c for c in cells if c.leaves > 1}
        leaves.update({c.path: c.first for c in cells if c.leaves == 1})
        if not split:
            break
        held = materialize(held)
        inside = held.where(F.col("_cell").isin(list(split)))
        widths = [F.max(f"_d{i}") - F.min(f"_d{i}") for i in range(len(dimensions))]
        for path, weight, *wide in inside.groupBy("_cell").agg(F.sum(size_col), *widths).collect():
            split[path].weight, split[path].widest = int(weight), max(range(len(wide)), key=lambda i: wide[i])
        value = _choice("_cell", {p: F.col(f"_d{c.widest}") for p, c in split.items()}, F.lit(0))
        end = F.shiftrightunsigned(F.col(text_hash), TEXT_BITS + level).bitwiseAND(F.lit(1)) * F.lit(top)
        value, level = F.when(is_heavy, end).otherwise(value), level + 1
        inside = inside.select("_cell", size_col, F.shiftleft(value, TEXT_BITS + ROW_BITS).bitwiseOR(F.col("_ties")).alias("_at"))
        for low, bits in _STEPS:
            searched = {p: c for p, c in split.items() if c.prefix >= 0 and c.weight}
            start = _choice("_cell", {p: F.lit(c.prefix << (low + bits)) for p, c in searched.items()}, F.lit(-1))
            slices = inside.where(F.shiftright(F.col("_at"), low + bits) == F.shiftright(start, low + bits))
            sums: dict[int, list] = {}
            for path, digit, weight in slices.groupBy("_cell", F.shiftright("_at", low).alias("_digit")).agg(F.sum(size_col)).collect():
                sums.setdefault(path, []).append((digit, int(weight)))
            for path, found in sums.items():
                cell = split[path]
                for digit, weight in sorted(found):
                    if cell.below + weight >= cell.goal or digit == max(found)[0]:
                        cell.options += [(cell.below, digit << low), (cell.below + weight, (digit + 1) << low)]
                        cell.prefix = digit
                        break
                    cell.below += weight
                if low == ROW_BITS:
                    (start_at, _), (end_at, _) = edges = cell.options[-2:]
                    if end_at - start_at <= cell.weight / cell.leaves:
                        cell.options, cell.prefix = [min(edges, key=lambda o: abs(o[0] - cell.goal))], -1
        cuts = {p: min(c.options, key=lambda o: abs(o[0] - c.goal))[1] if c.options else 0 for p, c in split.items()}
        at = F.shiftleft(value, TEXT_BITS + ROW_BITS).bitwiseOR(F.col("_ties"))
        side = _choice("_cell", {p: (at >= F.lit(cut)).cast("long") for p, cut in cuts.items()}, F.lit(0))
        deeper = F.col("_cell").isin(list(split))
        held = held.withColumn("_cell", F.when(deeper, 2 * F.col("_cell") + 1 + side).otherwise(F.col("_cell")))
        cells = [
            Cell(2 * c.path + 1 + half, n, c.first + half * (c.leaves // 2))
            for c in split.values()
            for half, n in enumerate((c.leaves // 2, c.leaves - c.leaves // 2))
        ]
    shard = _choice("_cell", {p: F.lit(n) for p, n in leaves.items()}, F.lit(0)).cast("int")
    return held.withColumn("shard", shard).drop("_ties", "_cell", *[f"_d{i}" for i in range(len(dimensions))])


def number_in_shards(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, gapless from 0 in each shard.

    A shard may hold any number of rows, so they are counted by task and numbered there;
    only the counts, one for each task and shard, are summed up in order.
    """
    placed = materialize(rows.withColumn("_task", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "_task").agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    own = Window.partitionBy("shard", "_task").orderBy("_row")
    return placed.withColumn("_slot", F.row_number().over(own) - 1).join(counts, ["shard", "_task"]).withColumn("slot", (F.col("_base") + F.col("_slot")).cast("long")).drop("_task", "_row", "_n", "_base", "_slot")


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", labels: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """``(id_col, size, text_crc32, shard, slot)`` for every document.

    ``size`` is the text's UTF-8 bytes plus one; a null text has none.  The dimensions are
    the logarithm of the size and a hash of each column in ``labels``; copies of a text take
    the labels of one of them and stay in one shard, unless they are larger than a shard.  A
    null text counts as a copy of the empty one.  Repeated and null ids keep a row each.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    narrow = docs.select(
        F.col(id_col).cast("long").alias(id_col),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("_text"),
        *[F.pmod(F.xxhash64(F.col(c).cast("string")), F.lit(1009)).alias(f"_l{i}") for i, c in enumerate(labels)],
    )
    narrow = materialize(narrow)
    names = [f"_l{i}" for i in range(len(labels))]
    copies = narrow.groupBy("_text").agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_copies"), *[F.min(c).alias(f"{c}m") for c in names]).where("_n > 1").drop("_n")
    grouped = narrow.join(copies, "_text", "left").select(
        id_col, "size", "text_crc32", "_text", "_copies", F.xxhash64(id_col).alias("_id"), F.log("size").alias("_size"), *[F.coalesce(f"{c}m", c).alias(c) for c in names]
    )
    dealt = assign_shards(grouped, "size", ["_size", *names], "_text", "_id", shards, "_copies")
    return number_in_shards(dealt.select(id_col, "size", "text_crc32", "shard"))
