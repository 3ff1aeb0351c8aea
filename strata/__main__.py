"""Run one job from the command line.

    python -m strata <job> <feed-folder> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the result is
written as Parquet.
"""

from __future__ import annotations

import argparse

from strata.jobs import all_jobs
from strata.session import build_session


def main() -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="strata")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding the feed tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    args = parser.parse_args()
    spark = build_session(args.master, f"strata-{args.job}")
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
