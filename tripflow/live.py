"""Run a live trip job on a Kafka topic until it is stopped.

    python -m tripflow.live index   --servers broker:9092 --out s3://bucket/index --index trips-live --nodes search-host
    python -m tripflow.live relay   --servers broker:9092 --out s3://bucket/relay
    python -m tripflow.live routing --servers broker:9092 --out s3://bucket/eta --model s3://bucket/models/model
    python -m tripflow.live tail    --servers broker:9092 --out s3://bucket/tail

``--out`` must be storage that all executors reach.  It holds the job's files and its checkpoint, from
which a job started again with the same ``--out`` goes on.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.models import duration
from tripflow.operators.search import load_mapping
from tripflow.schemas import LABELLED_TOPIC, UNLABELLED_TOPIC
from tripflow.session import build_session, use_utc
from tripflow.sinks import index_publisher, kafka_publisher
from tripflow.sources import read_topic
from tripflow.streaming import jobs
from tripflow.streaming.runner import AVAILABLE_NOW, Trigger


def options(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tripflow.live", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=["index", "relay", "routing", "tail"])
    parser.add_argument("--servers", required=True, help="Kafka brokers")
    parser.add_argument("--out", required=True, help="folder for the job's files and its checkpoint")
    parser.add_argument("--topic", help="topic to read; by default the one with the trips that the job needs")
    parser.add_argument("--starting-offsets", help="where a new query begins: earliest, latest or offsets as JSON")
    parser.add_argument("--max-offsets", type=int, help="most messages in one micro-batch")
    parser.add_argument("--every", default="10 seconds", help="time between micro-batches")
    parser.add_argument("--once", action="store_true", help="stop after the messages present at the start")
    parser.add_argument("--model", help="routing: folder of the trained duration model")
    parser.add_argument("--index", help="index: name of the search index")
    parser.add_argument("--nodes", default="localhost", help="index: hosts of the search index")
    parser.add_argument("--mappings", help="index: Parquet table of index mappings")
    args = parser.parse_args(argv)
    if args.job == "routing" and not args.model:
        parser.error("routing needs --model")
    if args.job == "index" and not args.index:
        parser.error("index needs --index")
    return args


def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the job; with ``--once`` it has finished on return."""
    use_utc(spark)
    topic = args.topic or (UNLABELLED_TOPIC if args.job == "routing" else LABELLED_TOPIC)
    messages = read_topic(spark, args.servers, topic, args.starting_offsets, args.max_offsets)
    to = (messages, f"{args.out}/files", f"{args.out}/checkpoint")
    trigger = AVAILABLE_NOW if args.once else Trigger(processing_time=args.every)
    if args.job == "index":
        mapping = load_mapping(spark.read.parquet(args.mappings), args.index) if args.mappings else None
        return jobs.live_index(*to, mapping, trigger, publish=index_publisher(args.index, nodes=args.nodes))
    if args.job == "relay":
        return jobs.calendar_relay(*to, trigger=trigger, publish=kafka_publisher(args.servers, jobs.CALENDAR_TOPIC))
    if args.job == "routing":
        model = duration.load_model(spark, args.model)
        return jobs.live_eta(messages, model, *to[1:], trigger=trigger, publish=kafka_publisher(args.servers))
    return jobs.tail_topic(*to, trigger=trigger)


if __name__ == "__main__":
    chosen = options()
    start(build_session(f"tripflow-live-{chosen.job}"), chosen).awaitTermination()
