"""Run one report job from the command line.

    python -m ordertally.plans.cli <report> <data_dir> [--out PATH] [--format parquet|csv] [--show N]

``<report>`` is a job name from :mod:`ordertally.plans.jobs` without its
``_job`` suffix (``--list`` prints them).  With ``--out`` the result is
written there (the path must not exist yet); otherwise its first rows are
shown.
"""

from __future__ import annotations

import argparse

from ordertally.plans import jobs
from ordertally.session import build_session


def report_names() -> list[str]:
    return sorted(n[:-4] for n in dir(jobs) if n.endswith("_job") and not n.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one order-to-cash report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.report:
        print("\n".join(report_names()))
        return
    if args.report not in report_names():
        parser.error(f"unknown report {args.report!r}")
    spark = build_session(args.master)
    df = getattr(jobs, f"{args.report}_job")(spark, args.data_dir)
    if args.out:
        writer = df.write.mode("errorifexists")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
