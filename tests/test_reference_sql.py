"""Each report against the reference SQL kept beside it (``<NAME>_SQL`` for
the function ``<name>``), on the odd-rows folder: nulls, copies, repeated keys."""

from __future__ import annotations

import os

import pytest

from table_compare import as_rows, duck
from lakeyard.plans import  order_warehouse

# Reports whose reference SQL has a different name, and SQL constants that
# state only a part of a job's output (they are checked elsewhere).
RENAMED = {"SALES_SUMMARY_SQL": "sales_summary"}
PARTIAL = {"RECONCILE_COUNTS_SQL"}


def test_reconcile_counts_matches_without_time(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = as_rows(order_warehouse.reconcile_counts(spark, folder).drop("compare_ts").collect())
    want = as_rows(duck(folder).execute(order_warehouse.RECONCILE_COUNTS_SQL).fetchall())
    assert got == want
