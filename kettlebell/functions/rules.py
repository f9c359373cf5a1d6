"""Column rules of the warehouse, stated once and reused by every check.

A rule is data: a column with an inclusive or exclusive numeric range (either bound may be
absent) or a set of allowed values.  From it we derive the pass predicate used by the
cleaning step, the per-rule violation counts and the violating-row listings.  NaN fails
every range (Spark orders NaN above all numbers, so ``NaN >= 0`` would otherwise pass).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    column: str
    lo: float | None = None
    hi: float | None = None
    lo_closed: bool = True
    hi_closed: bool = True
    allowed: tuple | None = None
    is_double: bool = False
    # suffix used when a non-NULL value fails: 'range', 'value' or 'fk'
    failure: str = "range"

    @property
    def has_value_rule(self) -> bool:
        return self.allowed is not None or self.lo is not None or self.hi is not None

    def holds(self, c: Column | None = None) -> Column:
        """Whether a value that is known not to be NULL satisfies the rule."""
        c = F.col(self.column) if c is None else c
        if self.allowed is not None:
            return c.isin(list(self.allowed))
        conds = []
        if self.is_double:
            conds.append(~F.isnan(c))
        if self.lo is not None:
            conds.append(c >= F.lit(self.lo) if self.lo_closed else c > F.lit(self.lo))
        if self.hi is not None:
            conds.append(c <= F.lit(self.hi) if self.hi_closed else c < F.lit(self.hi))
        out = F.lit(True) if not conds else conds[0]
        for extra in conds[1:]:
            out = out & extra
        return out

    def ok(self, c: Column | None = None) -> Column:
        """True when a non-NULL value satisfies the rule (NULL in, NULL out)."""
        c = F.col(self.column) if c is None else c
        # keep NULL-in / NULL-out semantics for the NULL check to own
        return F.when(c.isNotNull(), self.holds(c))

    def violated(self, c: Column | None = None) -> Column:
        """True for a non-NULL value that breaks the rule; False otherwise."""
        c = F.col(self.column) if c is None else c
        return c.isNotNull() & ~F.coalesce(self.ok(c), F.lit(True))

    @property
    def failure_name(self) -> str:
        return f"{self.column}_{self.failure}"


# The value rules of the session export, in export column order.  Ranges: '[' closed,
# '(' open.  Gender is an exact, case- and space-sensitive match.
EXPORT_RULES = [
    Rule("age", 10, 90),                                   # [10, 90]
    Rule("gender", allowed=("Male", "Female"), failure="value"),
    Rule("weight_kg", 20, 250, False, False, is_double=True),      # (20, 250)
    Rule("height_m", 0.5, 2.5, False, False, is_double=True),      # (0.5, 2.5)
    Rule("max_bpm", 60, 250),                              # [60, 250]
    Rule("avg_bpm", 40, 220),                              # [40, 220]
    Rule("resting_bpm", 30, 120),                          # [30, 120]
    Rule("duration_hours", 0, 5, False, True, is_double=True),     # (0, 5]
    Rule("calories", 0, None, True, True, is_double=True),         # [0, no bound)
    Rule("workout_type"),                                  # required, any text
    Rule("fat_pct", 0, 60, is_double=True),                # [0, 60]
    Rule("water_liters", 0, 10, is_double=True),           # [0, 10]
    Rule("days_per_week", 0, 7),                           # [0, 7]
    Rule("experience_level", allowed=(1, 2, 3)),           # refers to experience ids 1..3
    Rule("bmi", 0, 100, False, False, is_double=True),     # (0, 100)
]
EXPORT_RULES_BY_COLUMN = {r.column: r for r in EXPORT_RULES}

# Numeric ranges of the export, as reported by the range check (one per column).
RANGE_RULES = [
    r for r in EXPORT_RULES if r.allowed is None and (r.lo is not None or r.hi is not None)
]

# Allowed label sets of the catalogues.
GENDERS = ("Male", "Female")
EXPERIENCE_LABELS = ("Beginner", "Intermediate", "Advanced")
BMI_CATEGORIES = ("Underweight", "Normal", "Overweight", "Obese")

# Ranges of the fact's measures.
FACT_RULES = [
    Rule("max_bpm", 60, 250),
    Rule("avg_bpm", 40, 220),
    Rule("resting_bpm", 30, 120),
    Rule("duration_hours", 0, 5, False, True, is_double=True),
    Rule("calories", 0, None, True, True, is_double=True),
    Rule("water_liters", 0, 10, is_double=True),
    Rule("days_per_week", 0, 7),
]

# Member profile rules (the same as the export's profile columns).
MEMBER_RULES = [EXPORT_RULES_BY_COLUMN[c] for c in ("gender", "age", "height_m", "weight_kg", "fat_pct", "bmi")]

CALENDAR_RULES = [
    Rule("day", 1, 31),
    Rule("month", 1, 12),
    Rule("year", 1900, 2100),
    Rule("weekday", 0, 6),
]


def passes_all(rules: list[Rule], required: list[str]) -> Column:
    """True when every required column is non-NULL and every rule holds."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    for r in rules:
        if r.has_value_rule:
            cond = cond & F.col(r.column).isNotNull() & r.holds()
    return cond


def first_failure(rules: list[Rule]) -> Column:
    """Name of the first rule a row breaks: '<column>_null' or '<column>_<failure>'."""
    branches = None
    for r in rules:
        c = F.col(r.column)
        for cond, name in (
            (c.isNull(), f"{r.column}_null"),
            (~r.holds(), r.failure_name) if r.has_value_rule else (F.lit(False), None),  # not NULL here
        ):
            if name is None:
                continue
            branches = F.when(cond, F.lit(name)) if branches is None else branches.when(cond, F.lit(name))
    return branches
