"""Reports compared with plain-Python versions over the same correlated pairs."""

import re
from datetime import datetime, timedelta

import numpy as np
import pytest
from feedmatch.operators.components import components
from feedmatch.schemas import GOLD

DAY = datetime(2024, 7, 14, 10)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def gold(spark, rows):
    """Pairs made up from (event, page, similarity, days later)."""
    return spark.createDataFrame([(e, "1", "a", "p", "u", t, "me", "enwiki", s, DAY + timedelta(days=d)) for e, t, s, d in rows], GOLD)


def test_components_with_loops_and_repeats(spark):
    links = [(1, 2), (2, 1), (2, 3), (9, 8), (5, 5), (3, 3), (8, 7), (7, 10)]
    found = components(spark.createDataFrame(links, "a int, b int")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (5, 5), (7, 7), (8, 7), (9, 7), (10, 7)]
    assert components(spark.createDataFrame([], "a int, b int")).count() == 0
