"""Run a named query, or a whole job that writes its outputs, over a data folder.

    python -m socialstream --list
    python -m socialstream top_posts_daily --data /path/to/tables [--out result.parquet]
    python -m socialstream --job top_posts --data /path/to/tables --out /path/to/output [--overwrite]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from socialstream.catalog import BATCH_QUERIES
from socialstream.plans import jobs, published_jobs, replay_jobs

# Whole jobs: quarantine, one text folder and one published output per channel.
JOBS = {
    "ingest": jobs.run_feed_ingest_job,
    "friendship_histogram": jobs.run_friendship_histogram_job,
    "all_time_histogram": jobs.run_all_time_histogram_job,
    "top_posts": jobs.run_top_posts_job,
    "top_users": jobs.run_top_users_job,
    "result_store": jobs.run_result_store_job,
    "all_channels": jobs.run_all_channels_report,
    "results_history": published_jobs.run_results_history_job,
    "legacy_comparison": published_jobs.run_legacy_comparison_job,
    "late_corrections": replay_jobs.run_late_corrections_job,
    "replay_dataset": replay_jobs.run_replay_dataset_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="socialstream", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("--job", choices=sorted(JOBS), help="run a whole job instead of a query")
    parser.add_argument("--data", help="folder holding the captured tables as <table>.parquet")
    parser.add_argument("--out", help="output: Parquet file for a query, folder for a job")
    parser.add_argument("--overwrite", action="store_true", help="replace existing output")
    parser.add_argument("--list", action="store_true", help="list query and job names")
    args = parser.parse_args(argv)
    if args.list or not (args.query or args.job):
        print("\n".join(sorted(BATCH_QUERIES)))
        print("\n".join(f"--job {name}" for name in sorted(JOBS)))
        return 0
    if not args.data:
        parser.error("--data is required")
    spark = SparkSession.builder.appName(f"socialstream {args.job or args.query}").getOrCreate()
    if args.job:
        if not args.out:
            parser.error("--out is required for a job")
        JOBS[args.job](spark, args.data, args.out, overwrite=args.overwrite)
        return 0
    result = BATCH_QUERIES[args.query](spark, args.data)
    if args.out:
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
