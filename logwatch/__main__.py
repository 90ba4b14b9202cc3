"""Run one job from the command line.

    python -m logwatch <job> <data_dir> [--show N] [--output PATH] [--master local[8]]

``<job>`` is ``module.function`` inside ``logwatch.plans`` (for example
``sequences.python_then_vim_matches``).  The result is shown, or written as
parquet to ``--output`` (replacing it).
"""

from __future__ import annotations

import argparse
import importlib

from logwatch.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logwatch", description="Run a logwatch job.")
    parser.add_argument("job", help="module.function inside logwatch.plans")
    parser.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result here as parquet instead of printing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"logwatch.plans.{module_name}"), func_name)
    spark = build_session("logwatch-cli", master=args.master)
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
