"""Small inputs built by the tests: the catalogues and a twelve-row session export.

The session rows are made up for the tests.  They cover repeat members, BMI band edges,
all three intensity bands, rank ties, an unknown workout type (dropped), remapping of
types a gym does not offer, and the wrap of the synthetic date after 365 days.
"""

from __future__ import annotations

import datetime as dt

from kettlebell.schema import BMI_BAND, EXPERIENCE_TIER, EXPORT, GYM, GYM_OFFERING, TRAINING_TYPE, Catalogues

GOLDEN_CSV = """\
1,40,Male,90.0,1.80,190,150,60,1.50,900,Strength,20.0,3.0,4,3,30.00
2,35,Male,85.0,1.80,185,149,61,1.25,850,Cardio,21.0,2.8,4,2,29.99
3,30,Male,80.0,1.80,180,120,62,1.00,650,Yoga,22.0,2.6,3,2,25.00
4,20,Female,50.0,1.65,175,119,63,1.00,800,Cardio,25.0,2.0,3,1,18.49
5,20,Female,50.0,1.65,176,130,63,1.01,700,Cardio,25.0,2.1,3,1,18.49
6,25,Female,52.0,1.65,177,140,64,0.75,600,Cardio,26.0,2.2,2,1,18.50
7,30,Female,60.0,1.65,178,155,65,0.80,500,Cardio,27.0,2.3,2,1,22.00
32,35,Female,68.0,1.65,179,160,66,0.90,500,Cardio,28.0,2.4,3,2,24.99
33,40,Female,72.0,1.65,181,110,67,0.60,400,Cardio,29.0,2.5,2,1,26.40
365,20,Male,70.0,1.80,195,165,55,2.00,1200,HIIT,12.0,3.5,5,3,21.60
366,25,Male,75.0,1.80,170,125,56,1.20,450,Yoga,15.0,3.1,4,2,23.10
367,25,Male,75.0,1.80,171,126,56,1.10,430,Pilates,15.0,3.2,4,2,23.10
"""

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)


def export_row(values: list, recorded_at=T0, ingested_at=None, source_file="exports/test.csv") -> tuple:
    ingested_at = ingested_at or recorded_at + dt.timedelta(hours=1)
    return tuple(values) + (recorded_at, ingested_at, source_file)


def parse_golden() -> list[list]:
    types = [f.dataType.simpleString() for f in EXPORT.fields[:16]]
    rows = []
    for line in GOLDEN_CSV.strip().splitlines():
        vals = []
        for v, t in zip(line.split(","), types):
            vals.append(int(v) if t == "bigint" else float(v) if t == "double" else v)
        rows.append(vals)
    return rows


def golden_export(spark):
    return spark.createDataFrame([export_row(r) for r in parse_golden()], EXPORT)


def catalogues(spark, offerings=None) -> Catalogues:
    gyms = [(g, f"Gym {g:02d}", "") for g in range(1, 11)]
    types = [(1, "Cardio"), (2, "HIIT"), (3, "Strength"), (4, "Yoga")]
    offered = {g: [1, 2, 3, 4] for g in range(1, 6)}
    offered.update({6: [1, 2, 3], 7: [2, 3, 4], 8: [2, 3], 9: [1, 3, 4], 10: [1, 2, 4]})
    pairs = offerings if offerings is not None else [(g, t) for g, ts in offered.items() for t in ts]
    return Catalogues(
        gym=spark.createDataFrame(gyms, GYM),
        training_type=spark.createDataFrame(types, TRAINING_TYPE),
        gym_offering=spark.createDataFrame(pairs, GYM_OFFERING),
        experience_tier=spark.createDataFrame([(1, "Beginner"), (2, "Intermediate"), (3, "Advanced")], EXPERIENCE_TIER),
        bmi_band=spark.createDataFrame(
            [(1, "Underweight", 0.0, 18.5), (2, "Normal", 18.5, 25.0), (3, "Overweight", 25.0, 30.0), (4, "Obese", 30.0, 100.0)],
            BMI_BAND,
        ),
    )
