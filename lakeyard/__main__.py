"""Command-line runner for the ready-made reports and jobs.

    spark-submit --py-files lakeyard.zip -m lakeyard star.sales_rollup \\
        --input /data/raw --output /data/reports/sales_rollup
    python -m lakeyard --list

A job is ``<module>.<function>`` from ``lakeyard.plans``; it reads the raw
tables in ``--input`` and its result is written to ``--output`` (Parquet or
CSV) and/or shown.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeyard.plans import (activity, changes, customer_sales, multisource, order_warehouse, orders,
                            sales_summary, sales_warehouse, star, star_load)

MODULES = {"star": star, "star_load": star_load, "multisource": multisource, "activity": activity,
           "orders": orders, "order_warehouse": order_warehouse, "changes": changes, "customer_sales": customer_sales,
           "sales_warehouse": sales_warehouse, "sales_summary": sales_summary}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every documented plan function that takes (spark, folder), needs no
    other argument and returns a DataFrame, by ``module.name``."""
    found = {}
    for mod_name, mod in MODULES.items():
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__ or not fn.__doc__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if [p.name for p in params[:2]] != ["spark", "folder"]:
                continue
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if rest_optional and sig.return_annotation in ("DataFrame", DataFrame):
                found[f"{mod_name}.{name}"] = fn
    return found


def run(spark: SparkSession, job: str, folder: str, output: str | None = None, fmt: str = "parquet",
        show: int = 0) -> DataFrame:
    """Run one job on ``folder``; write its result to ``output`` and show
    ``show`` rows when asked. Returns the result."""
    available = jobs()
    if job not in available:
        raise SystemExit(f"unknown job {job!r}; see --list")
    result = available[job](spark, folder)
    if output:
        writer = result.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", "true").option("escape", '"').csv(output)
        else:
            writer.parquet(output)
    if show:
        result.show(show, truncate=False)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, then list the jobs or run one."""
    parser = argparse.ArgumentParser(prog="python -m lakeyard", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="module.function, for example star.sales_rollup")
    parser.add_argument("--input", help="folder holding the raw tables")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0, help="rows to print")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if not args.job or not args.input:
        parser.error("a job and --input are required")
    from lakeyard.session import build_session
    spark = build_session(master=args.master)
    run(spark, args.job, args.input, args.output, args.format, args.show)


if __name__ == "__main__":
    main()
