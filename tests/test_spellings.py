"""Which standard names delivered texts spell; the odd spellings are made up for the test."""

from pyspark.sql import functions as F

from kettlebell.plans import spellings


def test_spellings_resolve_but_abbreviations_do_not(spark):
    texts = {
        "Yoga": "Yoga", " yoga\t": "Yoga", "YÓGA": "Yoga", "Ｙｏｇａ": "Yoga", "　yoga ": "Yoga", "Yo ga": None, "": None, "Y": None,
        "Pilates": None, "hiit": None, "HIIT": "HIIT", "HiiT": "HiiT", "M": None,
    }
    export = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "Yoga", None])], "row_id long, workout_type string")
    names = spark.createDataFrame([("Yoga",), ("HIIT",), ("HiiT",), (None,)], "n string")
    found = spellings.spellings(export, "workout_type", names)
    rows = {r.raw_value: (r.standard_value, r.rows) for r in found.collect()}
    assert rows == {t: (name, 2 if t == "Yoga" else 1) for t, name in texts.items()}
    standard = spellings.standardised(export, {"workout_type": found})
    written = standard.orderBy("row_id").collect()
    assert [r.workout_type for r in written] == [name or t for t, name in texts.items()] + ["Yoga", None]
    assert spellings.spellings(export.where(F.lit(False)), "workout_type", names).count() == 0
    # A text that most rows share would otherwise bring them all to one task.
    assert "SortMergeJoin" not in standard._jdf.queryExecution().executedPlan().toString()
