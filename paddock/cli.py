"""Command line: the extraction, feature, training and prediction scripts.

    python -m paddock extract  --data DIR --out DIR [--years 2010-2023]
    python -m paddock features --data DIR --out DIR
    python -m paddock train    --data DIR
    python -m paddock predict  --data DIR [--race-date YYYYMMDD]
    python -m paddock run QUERY --data DIR [--out DIR]

Run it with ``spark-submit`` (or plain ``python`` for a local session); the
session's settings, including ``spark.checkpoint.dir`` for stored tables,
come from the submit command or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from paddock import jobs


def _years(text: str) -> tuple[int, int]:
    first, _, last = text.partition("-")
    return int(first), int(last or first)


def _job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction) if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("extract", "features", "train", "predict", "run"):
        p = sub.add_parser(name)
        if name == "run":
            p.add_argument("query", choices=_job_names())
        p.add_argument("--data", required=True, help="folder holding the delivered source tables")
        if name in ("extract", "features", "run"):
            p.add_argument("--out", help="output folder (default: under spark.checkpoint.dir)")
        if name == "extract":
            p.add_argument("--years", type=_years, default=(2010, 2023), help="year range, e.g. 2010-2023")
        if name == "predict":
            p.add_argument("--race-date", help="race day as YYYYMMDD (default: the latest)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"paddock-{args.command}").getOrCreate()
    if args.command == "extract":
        result = jobs.extract_to_year_folders(spark, args.data, args.out, *args.years)
    elif args.command == "features":
        result = jobs.build_feature_tables(spark, args.data, args.out)
    elif args.command == "train":
        result = jobs.train_win_model(spark, args.data)
    elif args.command == "predict":
        day = dt.datetime.strptime(args.race_date, "%Y%m%d").date() if args.race_date else None
        result = jobs.predict_race_win(spark, args.data, day)
    else:
        fn = getattr(jobs, args.query)
        kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
        result = fn(spark, args.data, **kwargs)
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
