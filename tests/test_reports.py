"""Report operators without reference SQL: the session join and top-N folding."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import data_dir
from visitstar.operators import reports as R
from visitstar.sources.readers import read_table


def test_join_sessions_keeps_every_page_view_once(spark):
    folder = data_dir("odd")
    pv, sessions = read_table(spark, folder, "dw_pageviews"), read_table(spark, folder, "dw_sessions")
    got = R.join_sessions(pv, sessions).select(pv.columns)
    assert got.exceptAll(pv).count() == 0 and pv.exceptAll(got).count() == 0


def test_top_n_folds_the_rest_and_keeps_small_inputs_whole(spark):
    # Made up for the test: five products, one with a NULL name.
    rows = [("a", 5), ("b", 4), ("c", 3), (None, 2), ("d", 1)]
    grouped = spark.createDataFrame(rows, "product_name string, additions bigint")
    order = [F.desc("additions"), F.asc_nulls_last("product_name")]
    folded = R.top_n_with_others(grouped, 3, "product_name", ["additions"], order).collect()
    assert [tuple(r) for r in folded] == [(1, "a", 5), (2, "b", 4), (3, "Others", 6)]
    whole = R.top_n_with_others(grouped, 5, "product_name", ["additions"], order).collect()
    assert [tuple(r) for r in whole] == [(1, "a", 5), (2, "b", 4), (3, "c", 3), (4, None, 2), (5, "d", 1)]
    one_left = R.top_n_with_others(grouped.where(F.col("additions") > 1), 4, "product_name", ["additions"],
                                   order).collect()
    assert [tuple(r) for r in one_left][-1] == (4, None, 2)


def test_join_sessions_reads_the_page_views_once(spark):
    folder = data_dir("sf0.01")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if sessions were too large
    try:
        plan = R.join_sessions(read_table(spark, folder, "dw_pageviews"), read_table(spark, folder, "dw_sessions"))
        text = plan._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert text.count("FileScan") == 2 and "SortMergeJoin" in text
