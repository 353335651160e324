"""Column profiles, outlets and archives brought to the gold table, each against a plain version."""

from pyspark.sql import functions as F

from feedmatch.operators.drift import column_profile
from feedmatch.plans import archives

NAN = float("nan")


def test_profile_compares_values_as_typed(spark):
    rows = [("d", "a", 0.0, 1, True), ("d", "A", -0.0, 1, None), ("d", "", NAN, 2, None), ("d", None, -NAN, None, None),
            ("d", "a ", 1e300, 1, None), (None, "a", None, 1, False), (None, None, None, None, False)]
    df = spark.createDataFrame(rows * 2, "day string, text string, x double, `odd.name` long, flag boolean")
    got = {(r.column_name, r.day): tuple(r)[2:] for r in column_profile(df, F.col("day"), ["text", "x", "odd.name", "flag", "day"]).collect()}
    assert got == {
        ("text", "d"): (10, 2, 0.2, 4, 2), ("x", "d"): (10, 0, 0.0, 3, 4), ("odd.name", "d"): (10, 2, 0.2, 2, 6), ("flag", "d"): (10, 8, 0.8, 1, 2),
        ("day", "d"): (10, 0, 0.0, 1, 10), ("text", None): (4, 2, 0.5, 1, 2), ("x", None): (4, 4, 1.0, 0, 0), ("odd.name", None): (4, 2, 0.5, 1, 2),
        ("flag", None): (4, 0, 0.0, 1, 4), ("day", None): (4, 4, 1.0, 0, 0)}
