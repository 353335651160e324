"""Plan shape: filters and projections reach the scan before any Python
stage, and no join degenerates into a cartesian product."""

import contextlib
import io

from feedmatch.operators import correlate as C
from feedmatch.operators import silver as S
from feedmatch.plans.inputs import edit_bronze_rows, news_silver_rows, edit_silver_rows


def physical(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_wiki_filter_is_pushed_into_the_scan(spark, data_root):
    edits = S.edit_silver(edit_bronze_rows(spark, f"{data_root}/sf0.001"))
    plan = physical(edits)
    assert "PushedFilters: [IsNotNull(wiki), EqualTo(wiki,enwiki)]" in plan
    # The scan reads only the columns silver needs.
    assert "meta_uri" not in plan.split("ReadSchema:")[1].split("\n")[0]
    # In the formatted tree the Python stage is the parent of the filter.
    tree = plan.split("\n\n")[0]
    assert tree.index("MapInArrow") < tree.index("Filter")


def test_backfill_range_reaches_the_scan(spark, data_root):
    edits = edit_bronze_rows(spark, f"{data_root}/sf0.001").where(
        "timestamp >= 1719792000 AND timestamp < 1720915200")
    plan = physical(S.edit_silver(edits))
    assert "GreaterThanOrEqual(timestamp,1719792000)" in plan and "LessThan(timestamp,1720915200)" in plan


def test_no_cartesian_product_in_the_correlation(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for method in ("matrix", "native"):
        plan = physical(C.semantic_correlate(news_silver_rows(spark, folder), edit_silver_rows(spark, folder),
                                             method=method))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
