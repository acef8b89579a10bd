"""Physical plans of the main queries: filters reach the Parquet scan, only the needed columns are
read, and the top-N per window is limited in each task before its shuffle."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.parsing import access_fields, with_fields
from clickpulse.operators.dedupe import dealt_by
from clickpulse.plans import behavior, hot_items, hot_pages, traffic
from clickpulse.sources.files import read_ordered_lines
from clickpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_hot_items_pushes_the_view_filter_and_limits_per_task(spark, folder):
    text = plan(hot_items.hot_items(spark, folder))
    assert "EqualTo(behavior,pv)" in text and "IsNotNull(item_id)" in text
    assert "ReadSchema: struct<seq:bigint,item_id:bigint,behavior:string,ts:timestamp>" in text
    assert text.count("WindowGroupLimit") >= 2


def test_page_windows_push_the_method_filter(spark, folder):
    text = plan(hot_pages.url_window_counts(spark, folder))
    assert "EqualTo(method,GET)" in text
    assert "ReadSchema: struct<seq:bigint,ts:timestamp,method:string,url:string>" in text


def test_page_views_read_three_columns(spark, folder):
    text = plan(traffic.page_views(spark, folder))
    assert "EqualTo(behavior,pv)" in text
    assert "ReadSchema: struct<seq:bigint,behavior:string,ts:timestamp>" in text


def test_window_counts_of_revisions_are_merged_not_broadcast(spark, folder):
    """Spark measures pane counts before they are copied to their windows, so it must not choose the join by size."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        hot_pages.hot_pages_late_revisions(spark, folder).explain("extended")
    logical = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert logical.count("strategy=merge") >= 2


def test_a_line_is_split_once_for_all_fields_and_filters(spark, folder):
    typed = behavior.behavior_views(behavior.accepted(behavior.parse_deliveries(read_table(spark, folder, "action_records"))))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        typed.explain("extended")
    assert out.getvalue().split("== Physical Plan ==")[1].count("split(") == 1


def test_ordered_lines_are_parsed_once_and_stay_in_their_tasks(spark, scratch_dir):
    # An invented log line.
    spark.createDataFrame([("192.0.2.1 - - 02/03/2026:00:00:00 +0000 GET /a",)], "value string").write.text(scratch_dir + "/log")
    text = plan(read_ordered_lines(spark, scratch_dir + "/log", parse=lambda lines: with_fields(lines, access_fields())))
    assert "split(" not in text and "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_more_rows_take_more_tasks_to_remove_copies(spark, folder):
    dealt = dealt_by(spark.range(100_000), "id", task_rows=1_000)
    assert dealt.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 1_500
    # Views reach those tasks as they are; a task that reads many would need memory for each to find copies first.
    exchange = plan(hot_items.approx_hot_items(spark, folder)).split("REPARTITION_BY_NUM")
    assert len(exchange) == 2 and "hashpartitioning(seq" in exchange[0]
