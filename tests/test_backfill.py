"""A backfill replaces its hours in the gold table and no others."""

import uuid

import pytest
from feedmatch.sources.tables import register_table, replace_partitions

SCHEMA = "name string, event_hour string"


def test_only_the_given_partitions_change(spark, scratch):
    table = f"t_{uuid.uuid4().hex}"
    register_table(spark, table, spark.createDataFrame([], SCHEMA).schema, "test", {"quality": "gold"},
                   f"{scratch}/table", partition_by="event_hour")

    def fill(rows, hours, run):
        replace_partitions(spark.createDataFrame(rows, SCHEMA), table, "event_hour", hours, f"{scratch}/{run}")
        return sorted(map(tuple, spark.table(table).collect()))

    first = [("a", "2024070100"), ("b", "2024070101"), ("b", "2024070101"), ("c", "2024070102")]
    assert fill(first, ["2024070100", "2024070101", "2024070102"], 1) == first
    # One hour gets new rows, one is emptied, one isn't touched.
    assert fill([("new", "2024070100")], ["2024070100", "2024070101"], 2) == [("c", "2024070102"), ("new", "2024070100")]
    assert fill([], ["2024070102"], 3) == [("new", "2024070100")]
    with pytest.raises(ValueError):
        fill([("x", "2024070109")], ["2024070100"], 4)
