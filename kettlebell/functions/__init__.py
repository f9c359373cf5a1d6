"""Column-level helpers built from Spark SQL built-ins (no Python UDFs)."""

from kettlebell.functions.dates import cyclic_date, weekday_sunday0
from kettlebell.functions.rounding import avg_exact, ratio_round, sum_exact, units

__all__ = ["avg_exact", "ratio_round", "sum_exact", "units", "cyclic_date", "weekday_sunday0"]
