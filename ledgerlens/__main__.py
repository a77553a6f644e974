"""Run one job over a tables folder and write its result.

    python -m ledgerlens list
    python -m ledgerlens run NAME --tables DIR --out DIR [--format json|parquet|csv] [--show N]

Every run writes a new folder below the output folder and prints its name.
"""

from __future__ import annotations

import argparse
import sys

from ledgerlens.plans.catalog import jobs
from ledgerlens.session import build_session
from ledgerlens.sources.sinks import show_preview, write_result


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--format", default="json", choices=("json", "parquet", "csv"))
    run.add_argument("--show", type=int, default=0)
    run.add_argument("--master")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.cmd == "list":
        for name in sorted(catalog):
            doc = (catalog[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.name not in catalog:
        print(f"unknown job {args.name!r}; see 'python -m ledgerlens list'", file=sys.stderr)
        return 2
    spark = build_session(master=args.master)
    result = catalog[args.name](spark, args.tables)
    if args.out:
        print(write_result(result, args.out, args.format))
    if args.show:
        show_preview(result, args.show)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
