"""Command line: run the main jobs with ``python -m tessera <job> ...`` (or through spark-submit).

Batch jobs print their bounded result or, with ``--out``, write it as Parquet.
Stream jobs run until stopped, or with ``--once`` process what has arrived and stop.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import movies, replays, streams, telemetry
from tessera.session import build_session
from tessera.sources.files import write_parquet
from tessera.sources.topics import Topic
from tessera.streaming.sinks import AVAILABLE_NOW, CONSOLE, EVERY_TWO_SECONDS, Sink


def _topic(name: str, servers: str | None, path: str | None, group: str | None = None) -> Topic:
    return Topic(name, servers=servers, path=None if servers else path, group=group)


def _deliver(df: DataFrame, out: str | None, rows: int) -> None:
    if out:
        write_parquet(df, out)
    else:
        df.show(rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__)
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    jobs = parser.add_subparsers(dest="job", required=True)

    job = jobs.add_parser("most-rated", help="the most-rated movies from CSV exports")
    job.add_argument("--movies", required=True)
    job.add_argument("--ratings", required=True)
    job.add_argument("-n", type=int, default=100)
    job.add_argument("--out")

    job = jobs.add_parser("weighted-top", help="Bayesian weighted ranking from CSV exports, via Parquet copies")
    job.add_argument("--movies", required=True)
    job.add_argument("--ratings", required=True)
    job.add_argument("--parquet-dir", required=True)
    job.add_argument("-m", type=float, default=25000)
    job.add_argument("-n", type=int, default=20)
    job.add_argument("--overwrite", action="store_true", help="replace earlier Parquet copies")
    job.add_argument("--out")

    job = jobs.add_parser("telemetry-summary", help="lines per device and light state, mean temperature per device")
    job.add_argument("--readings", required=True)
    job.add_argument("--out", help="folder for the two results (light_counts, mean_temp)")

    for name, source, text in (("window-means", "source-events", "30-second temperature means per device on a stream"),
                               ("device-counts", "my-source-topic", "per-event running counts per device on a stream"),
                               ("device-totals", "event-consumer-topic", "the same counts without event times"),
                               ("count-latency", "my-sink-topic", "how late each running count is")):
        job = jobs.add_parser(name, help=text)
        job.add_argument("--servers", help="Kafka bootstrap servers; without, topics are folders")
        job.add_argument("--source", default=source)
        job.add_argument("--source-path")
        job.add_argument("--group", help="Kafka consumer group")
        job.add_argument("--from-start", action="store_true", help="take the stored messages too, not only new ones")
        job.add_argument("--checkpoint", required=True)
        job.add_argument("--partitions", type=int, help="state partitions of a first start")
        job.add_argument("--once", action="store_true", help="process what has arrived, then stop")
        if name != "count-latency":
            targets = {"device-counts": "my-sink-topic", "device-totals": "event-aggregator-topic"}
            job.add_argument("--target", default=targets.get(name), help="topic for the results")
            job.add_argument("--target-path")
        if name in ("window-means", "count-latency"):
            job.add_argument("--out", help="Parquet folder for the results instead of the console")

    job = jobs.add_parser("replay", help="publish telemetry lines as fresh events")
    job.add_argument("--readings", required=True)
    job.add_argument("--servers")
    job.add_argument("--topic-path")
    job.add_argument("--narrow", action="store_true", help="{ts, device} events in epoch milliseconds")
    job.add_argument("-n", type=int, help="number of events (default: two passes)")
    job.add_argument("--start", type=int, help="time of the first event in epoch milliseconds (default: now)")
    return parser


def _start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    source = _topic(args.source, args.servers, args.source_path, args.group)
    how = {
        "trigger": AVAILABLE_NOW if args.once else EVERY_TWO_SECONDS,
        "starting": "earliest" if args.from_start else "latest",
        "partitions": args.partitions,
    }
    if args.job == "device-counts":
        return streams.device_count_stream(spark, source, _topic(args.target, args.servers, args.target_path), args.checkpoint, **how)
    if args.job == "device-totals":
        return streams.device_total_count_stream(spark, source, _topic(args.target, args.servers, args.target_path), args.checkpoint, **how)
    if args.job == "window-means" and args.target:
        return streams.window_results_to_topic(spark, source, _topic(args.target, args.servers, args.target_path), args.checkpoint, **how)
    sink = Sink("parquet", path=args.out) if args.out else CONSOLE
    job = streams.windowed_temp_mean_stream if args.job == "window-means" else streams.device_count_latency
    return job(spark, source, args.checkpoint, sink, **how)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    if args.job == "most-rated":
        _deliver(movies.most_rated_movies(spark, args.movies, args.ratings, n=args.n), args.out, args.n)
    elif args.job == "weighted-top":
        mode = "overwrite" if args.overwrite else "errorifexists"
        _deliver(movies.weighted_top_movies(spark, args.movies, args.ratings, args.parquet_dir, args.m, args.n, mode), args.out, args.n)
    elif args.job == "telemetry-summary":
        summary = telemetry.telemetry_summary(spark, args.readings)
        if args.out:
            write_parquet(summary.light_counts, f"{args.out}/light_counts")
            write_parquet(summary.mean_temp, f"{args.out}/mean_temp")
        else:
            summary.light_counts.show(2**31 - 1, truncate=False)
            summary.mean_temp.show(2**31 - 1, truncate=False)
    elif args.job == "replay":
        start = int(time.time() * 1000) if args.start is None else args.start
        if args.narrow:
            topic = _topic(replays.DEVICE_TOPIC, args.servers, args.topic_path)
            events = replays.device_replay_millis(spark, args.readings, topic, n=args.n, start_millis=start)
        else:
            topic = _topic(replays.TELEMETRY_TOPIC, args.servers, args.topic_path)
            events = replays.telemetry_replay_iso(spark, args.readings, topic, n=args.n, start_millis=start)
        print(f"published {events.count()} events to {topic.name}")
    else:
        _start_stream(spark, args).awaitTermination()


if __name__ == "__main__":
    main()
