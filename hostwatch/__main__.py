"""Run one job over a folder of landed tables and write its result.

    python -m hostwatch JOB TABLES_DIR OUTPUT [--format parquet|json|csv] [--master local[8]]
    python -m hostwatch --list
"""

import argparse
import sys

from hostwatch.plans import access, archives, histories, ingest, metrics, reports, tables
from hostwatch.streaming import jobs as streams

JOBS = {}
for module in (metrics, access, archives, histories, tables, ingest, reports, streams):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            code = getattr(fn, "__code__", None)
            if code is not None and code.co_varnames[:2] == ("spark", "tables_dir"):
                JOBS[name] = fn


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="hostwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in JOBS or not args.tables_dir or not args.output:
        parser.error("need a known JOB, TABLES_DIR and OUTPUT (see --list)")
    from hostwatch.session import build_session

    spark = build_session(app_name=f"hostwatch-{args.job}", master=args.master)
    JOBS[args.job](spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
