"""Declared schemas of the export, the catalogues and the eight warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


# The session export as delivered: sixteen measured columns plus three delivery columns.
EXPORT = _struct(
    ("row_id", L), ("age", L), ("gender", S), ("weight_kg", D), ("height_m", D),
    ("max_bpm", L), ("avg_bpm", L), ("resting_bpm", L), ("duration_hours", D),
    ("calories", D), ("workout_type", S), ("fat_pct", D), ("water_liters", D),
    ("days_per_week", L), ("experience_level", L), ("bmi", D),
    ("recorded_at", T.TimestampType()), ("ingested_at", T.TimestampType()),
    ("source_file", S),
)
EXPORT_COLUMNS = EXPORT.fieldNames()
# The sixteen columns every warehouse rule applies to (row_id .. bmi).
MEASURED_COLUMNS = EXPORT_COLUMNS[:16]

# A member is identified by this body profile; it is also the member sort order.
PROFILE = ["gender", "age", "height_m", "weight_kg", "fat_pct", "bmi"]

# Catalogues delivered next to the export.
GYM = _struct(("gym_id", L), ("gym_name", S), ("offered_types", S))
TRAINING_TYPE = _struct(("training_type_id", L), ("training_type", S))
GYM_OFFERING = _struct(("gym_id", L), ("training_type_id", L))
EXPERIENCE_TIER = _struct(("experience_id", L), ("label", S))
BMI_BAND = _struct(("bmi_category_id", L), ("bmi_category", S), ("bmi_min", D), ("bmi_max", D))

CATALOGUES = {
    "gym": GYM,
    "training_type": TRAINING_TYPE,
    "gym_offering": GYM_OFFERING,
    "experience_tier": EXPERIENCE_TIER,
    "bmi_band": BMI_BAND,
}

# The eight warehouse tables.
DIM_GYM = GYM
DIM_WORKOUT_TYPE = _struct(("workout_type_id", L), ("workout_type", S))
BRIDGE_GYM_TYPE = _struct(("gym_id", L), ("workout_type_id", L))
DIM_MEMBER = _struct(
    ("member_id", L), ("gym_id", L), ("gender", S), ("age", L), ("height_m", D),
    ("weight_kg", D), ("fat_pct", D), ("bmi", D),
)
DIM_EXPERIENCE = EXPERIENCE_TIER
DIM_BMI_CATEGORY = BMI_BAND
DIM_CALENDAR = _struct(
    ("date", T.DateType()), ("date_display", S), ("day", L), ("month", L), ("year", L),
    ("weekday", L),
)
FACT_SESSION = _struct(
    ("session_id", L), ("date", T.DateType()), ("member_id", L), ("workout_type_id", L),
    ("experience_id", L), ("bmi_category_id", L), ("max_bpm", L), ("avg_bpm", L),
    ("resting_bpm", L), ("duration_hours", D), ("calories", D), ("water_liters", D),
    ("days_per_week", L),
)

WAREHOUSE_SCHEMAS = {
    "dim_gym": DIM_GYM,
    "dim_workout_type": DIM_WORKOUT_TYPE,
    "bridge_gym_type": BRIDGE_GYM_TYPE,
    "dim_member": DIM_MEMBER,
    "dim_experience": DIM_EXPERIENCE,
    "dim_bmi_category": DIM_BMI_CATEGORY,
    "dim_calendar": DIM_CALENDAR,
    "fact_session": FACT_SESSION,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Catalogues:
    """The five seed catalogues a warehouse build needs."""

    gym: DataFrame
    training_type: DataFrame
    gym_offering: DataFrame
    experience_tier: DataFrame
    bmi_band: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


@dataclass
class Warehouse:
    """The eight tables of the star schema."""

    dim_gym: DataFrame
    dim_workout_type: DataFrame
    bridge_gym_type: DataFrame
    dim_member: DataFrame
    dim_experience: DataFrame
    dim_bmi_category: DataFrame
    dim_calendar: DataFrame
    fact_session: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
