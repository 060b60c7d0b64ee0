"""Command line: run one job over a catalogue folder and write its result as CSV.

    python -m parcelscope JOB BASE_DIR OUT_DIR [--master local[8]] [--conf key=value ...]
    python -m parcelscope --list
"""

from __future__ import annotations

import argparse
import sys

from parcelscope.jobs import JOBS


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="parcelscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("out_dir", nargs="?", help="folder to write the result to (CSV)")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            print(f"{name:36s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.base_dir or not args.out_dir:
        parser.error("give a known job, a base folder and an output folder")
    from parcelscope.settings import build_session
    from parcelscope.sources.csv import write_csv_table

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"parcelscope-{args.job}", args.master, conf)
    result = JOBS[args.job](spark, args.base_dir)
    write_csv_table(result, args.out_dir)
    print(f"wrote {args.job} to {args.out_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
