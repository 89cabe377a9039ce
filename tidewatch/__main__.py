"""Run one job from the command line.

    python -m tidewatch JOB TABLES_DIR [--show N] [--out PATH] [--master URL] [--checkpoint-dir DIR]

JOB is the name of any job in ``tidewatch.plans`` (for example ``english_drift_slice`` or
``feed_ingest_batch``); TABLES_DIR holds one Parquet file per stored table. The result is
shown, or written as Parquet to PATH when ``--out`` is given.
"""

from __future__ import annotations

import argparse
import sys

from tidewatch.plans import classifier, corpus, feeds, scores, streams, topics
from tidewatch.session import build_session

MODULES = (corpus, topics, scores, classifier, feeds, streams)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewatch", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="used only when the cluster names none")
    args = parser.parse_args(argv)
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
