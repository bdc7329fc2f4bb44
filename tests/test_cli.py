"""The command-line runner finds every report and writes its result."""

from __future__ import annotations

import os

from lakeyard.__main__ import jobs, main, run


def test_every_plan_function_is_a_job():
    names = jobs()
    assert "star.sales_rollup" in names and "changes.cdc_sync" in names and "order_warehouse.elt_load" in names
    assert all("._" not in n for n in names)


def test_run_writes_the_result(spark, data_root, scratch):
    out = f"{scratch}/report"
    result = run(spark, "star.sales_by_category", os.path.join(data_root, "odd"), out, "csv")
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == result.count() > 0


def test_list(capsys):
    main(["--list"])
    assert "star.sales_rollup:" in capsys.readouterr().out
