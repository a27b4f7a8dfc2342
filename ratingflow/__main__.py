"""Run one job from the command line.

    python -m ratingflow JOB DATA_DIR [--out PATH] [--show N] [--master URL] [--checkpoint-dir PATH]

Without ``--out`` the first rows are printed; with it the result is written
as parquet to PATH (which must not exist yet).  ``python -m ratingflow list``
prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from ratingflow.plans.catalogue import jobs
from ratingflow.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ratingflow")
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir", help="shared folder for intermediate tables")
    args = parser.parse_args(argv)
    table = jobs()
    if args.job == "list":
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; jobs: {', '.join(sorted(table))}")
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    df = table[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
