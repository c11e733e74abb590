"""Command line: run a batch job over a folder of message tables, or start a live job.

    spark-submit --py-files panewise.zip -m panewise batch window_summary_backfill IN OUT
    spark-submit ... -m panewise live-summary --source DIR --topic DIR --dead-letter DIR --checkpoint DIR
    spark-submit ... -m panewise live-ingest --source DIR --records DIR --rejects DIR --checkpoint DIR

A batch job's result is written as Parquet to OUT (replacing what a previous
run of the same command wrote there).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panewise.plans import ingest_jobs, replay_jobs, summary_jobs, topic_jobs
from panewise.session import build_session
from panewise.streaming import ingest as ingest_stream
from panewise.streaming import summary as summary_stream


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every documented job of the form ``job(spark, tables_dir) -> DataFrame``, by name."""
    jobs = {}
    for module in (ingest_jobs, summary_jobs, replay_jobs, topic_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or not fn.__doc__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="panewise", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    batch = sub.add_parser("batch", help="run one batch job and write its result")
    batch.add_argument("job", choices=sorted(batch_jobs()))
    batch.add_argument("tables_dir")
    batch.add_argument("output_dir")
    live = sub.add_parser("live-summary", help="the live window summary, until stopped")
    for flag in ("--source", "--topic", "--dead-letter", "--checkpoint"):
        live.add_argument(flag, required=True)
    live.add_argument("--window-seconds", type=int, default=60)
    live.add_argument("--lateness-seconds", type=int, default=0)
    live.add_argument("--feed-ended", action="store_true",
                      help="take what is left of an ended feed, publish its last windows and stop")
    ingest = sub.add_parser("live-ingest", help="the live ingest into records and rejects tables, until stopped")
    for flag in ("--source", "--records", "--rejects", "--checkpoint"):
        ingest.add_argument(flag, required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "batch":
        batch_jobs()[args.job](spark, args.tables_dir).write.mode("overwrite").parquet(args.output_dir)
    elif args.command == "live-summary":
        summary_stream.run_window_summary(
            spark, args.source, args.topic, args.dead_letter, args.checkpoint,
            window_seconds=args.window_seconds, lateness_seconds=args.lateness_seconds,
            feed_ended=args.feed_ended, trigger={"availableNow": True} if args.feed_ended else None,
        )
    else:
        ingest_stream.start_load_records(spark, args.source, args.records, args.rejects, args.checkpoint).wait()


if __name__ == "__main__":
    main()
