"""Run one job from the command line.

    python -m marquee <module>.<job> <data_dir> [--show N] [--out PATH] [--master URL]

``<module>.<job>`` names a function of ``marquee.plans``, for example
``ratings.movie_rating_summary`` or ``streams.stream_ingest_ratings``. The
result is shown (``--show``) or written as Parquet (``--out``).
"""

from __future__ import annotations

import argparse
import importlib

from marquee.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. ratings.movie_rating_summary")
    parser.add_argument("data_dir", help="folder with one Parquet dataset per table")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--out", help="write the result to this Parquet folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"marquee.plans.{module_name}"), function_name)
    spark = build_session(f"marquee {args.job}", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
