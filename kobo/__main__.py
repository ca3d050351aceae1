"""Run one job from the command line and print or store its result.

    python -m kobo JOB TABLES_DIR [--show N] [--out FOLDER] [--cores N]

JOB is a job name such as ``top_products`` or ``refresh_warehouse``; TABLES_DIR holds the
sheet tables (for ``load_workbooks``, the workbooks). Without ``--out`` the first rows are
printed; with it the result is written as Parquet to a new folder. On a cluster, start it with spark-submit instead of a local session.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ("kobo.plans.loading", "kobo.plans.warehouse", "kobo.plans.marts",
           "kobo.plans.insights", "kobo.plans.checks", "kobo.plans.headers",
           "kobo.plans.current_state", "kobo.plans.quality", "kobo.plans.analytics",
           "kobo.plans.sketches", "kobo.plans.territories", "kobo.plans.baskets",
           "kobo.plans.reports", "kobo.plans.workbook_load", "kobo.plans.distributor_history",
           "kobo.plans.restatements", "kobo.plans.sales_wide", "kobo.plans.forecast",
           "kobo.plans.segments", "kobo.plans.target_model", "kobo.plans.merged_history",
           "kobo.plans.corrections", "kobo.plans.growth_drivers", "kobo.plans.cross_sell", "kobo.plans.attribution",
           "kobo.streaming.exports")

# A job takes a session and the folder of sheet tables, or of workbooks.
JOB_INPUTS = (["spark", "tables_dir"], ["spark", "folder"])


def find_job(name: str):
    """The function called ``name`` that takes a session and a folder."""
    for module_name in MODULES:
        job = getattr(importlib.import_module(module_name), name, None)
        if inspect.isfunction(job) and list(inspect.signature(job).parameters)[:2] in JOB_INPUTS:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kobo", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)

    from kobo.session import local_session

    job = find_job(args.job)
    spark = local_session(cores=args.cores)
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
