"""Keep the stored ratings current from a message log until stopped.

    python -m marquee.ingest BROKERS CHECKPOINT DEBUG [--topics ratings,ratings-replay] [--table PATH]

BROKERS names Kafka brokers (host:port, separated by commas), or a folder of
Parquet files with Kafka's columns. DEBUG is true or false; true logs the first
rows of every micro-batch. The command ends after the micro-batch in hand when it
gets an interrupt or a termination signal, and goes on from there when it is
started again with the same CHECKPOINT.
"""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.schemas import RATING_BY_MOVIE
from marquee.session import build_session
from marquee.sources.changes import ChangeTable
from marquee.sources.messages import MessageSource, stream_messages
from marquee.streaming.ingest import ingest_ratings


def arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="marquee.ingest", description=__doc__.splitlines()[0])
    parser.add_argument("brokers", help="Kafka brokers, or a folder of message files")
    parser.add_argument("checkpoint", help="folder from which a restart goes on")
    parser.add_argument("debug", choices=("true", "false"), help="whether to log rows of each micro-batch")
    parser.add_argument("--topics", default="ratings", help="names separated by commas")
    parser.add_argument("--table", help="folder of the rating table (default: <checkpoint>-ratings)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    args.topics = tuple(dict.fromkeys(name for t in args.topics.split(",") if (name := t.strip())))
    args.table = args.table or f"{args.checkpoint.rstrip('/')}-ratings"
    return args


def source_of(brokers: str, topics: Sequence[str]) -> MessageSource:
    if "/" in brokers:
        return MessageSource(path=brokers, topics=topics)
    return MessageSource(format="kafka", options={"kafka.bootstrap.servers": brokers}, topics=topics)


def start(spark: SparkSession, args: argparse.Namespace) -> tuple[StreamingQuery, ChangeTable]:
    """The running ingest and its table."""
    table = ChangeTable(spark, args.table, RATING_BY_MOVIE)
    query = ingest_ratings(stream_messages(spark, source_of(args.brokers, args.topics)), table, args.checkpoint,
                           quarantine=f"{args.table}-rejected", preview=5 if args.debug == "true" else 0)
    return query, table


def run_until(stop: threading.Event, query: StreamingQuery) -> None:
    """Wait for the query to fail or for ``stop``; then end it between two micro-batches."""
    while query.isActive and not stop.is_set():
        query.awaitTermination(1)
    while query.isActive and query.status["isTriggerActive"]:
        query.awaitTermination(0.1)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"rating ingest failed: {query.exception()}")


def main(argv: Sequence[str] | None = None) -> None:
    args = arguments(argv)
    logging.basicConfig(level=logging.INFO if args.debug == "true" else logging.WARNING)
    stop = threading.Event()
    query, _ = start(build_session("marquee rating ingest", master=args.master), args)
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    run_until(stop, query)


if __name__ == "__main__":
    main()
