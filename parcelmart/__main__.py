"""Run one job from the command line.

    python -m parcelmart <job> <raw-tables-folder> [--out FOLDER] [--show N] [--master local[8]]

The raw tables folder holds one Parquet table per raw table
(``market_orders.parquet``, ``order_items.parquet`` ...). With ``--out`` the
result is written as Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from parcelmart.plans import jobs
from parcelmart.session import build_session

JOBS = {
    name.removesuffix("_job"): fn
    for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__ and not name.startswith("_")
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="parcelmart", description="Run a fulfilment analytics job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder of raw Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(f"parcelmart-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
