"""Physical plans: no Python in the hot path, filters and column pruning
reach the Parquet scan, and small dimensions are broadcast."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from lakeyard.plans import activity, orders, star


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_year_filter_and_columns_reach_the_scan(spark, data_root):
    text = plan_text(star.dice_sales(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(date_id), GreaterThanOrEqual(date_id,20240000)" in text
    assert "ReadSchema: struct<date_id:int,product_id:bigint,store_id:bigint,quantity:int," in text


def plan_tree(df) -> str:
    """The operator tree of the formatted plan (without the node details)."""
    return plan_text(df).split("\n\n")[0]


def test_dimensions_are_broadcast(spark, data_root):
    tree = plan_tree(star.sales_cube(spark, os.path.join(data_root, "sf0.001")))
    assert tree.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in tree


def test_cube_expands_a_pre_aggregate(spark, data_root):
    tree = plan_tree(star.sales_cube(spark, os.path.join(data_root, "sf0.001")))
    # Read top-down: the Expand sits above an aggregation of the joined facts,
    # so it copies pre-aggregated cells rather than fact rows.
    expand = tree.index("Expand")
    assert expand < tree.index("BroadcastHashJoin")
    assert "HashAggregate" in tree[expand:tree.index("BroadcastHashJoin")]


def test_global_order_only_over_aggregated_rows(spark, data_root):
    # The quartile window orders all stores at once, but only after the facts
    # were aggregated to one row per store.
    text = plan_text(star.store_quartiles(spark, os.path.join(data_root, "sf0.001")))
    tree = text.split("\n\n")[0]
    window = tree.index("Window")
    assert "HashAggregate" in tree[window:]


def test_fact_scan_reads_only_the_columns_a_report_uses(spark, data_root):
    text = plan_text(star.sales_by_category(spark, os.path.join(data_root, "sf0.001")))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<product_id:bigint,quantity:int,sales_amount:decimal(14,2)>" in schemas
    assert not any("cost_amount" in s or "customer_id" in s for s in schemas)


def test_funnel_reads_the_events_once(spark, data_root):
    tree = plan_tree(activity.event_funnel(spark, os.path.join(data_root, "sf0.001")))
    assert tree.count("Scan parquet") == 1 and "Join" not in tree


def test_column_profile_copies_no_rows(spark, data_root):
    # Several distinct counts in one aggregation would copy and sort every row once per column.
    assert "Expand" not in plan_text(orders.profile_columns(spark, os.path.join(data_root, "sf0.001")))
