"""Routing service that sends each incoming record to the processed or the invalid topic."""

from __future__ import annotations

from dataclasses import replace

from heatsieve.operators.parsing import parse_records
from heatsieve.operators.payloads import route_records
from heatsieve.operators.validation import validate
from heatsieve.rules import STRICT_RULES, Rules
from heatsieve.schemas import INVALID_TOPIC, PROCESSED_TOPIC
from heatsieve.sources.topics import StartPosition, Topic
from heatsieve.streaming.runner import StreamJob
from heatsieve.streaming.sinks import Sink


def add_routing(
    job: StreamJob,
    topic: Topic,
    sink: Sink,
    start: StartPosition = "latest",
    rules: Rules = STRICT_RULES,
    processed_topic: str = PROCESSED_TOPIC,
    invalid_topic: str = INVALID_TOPIC,
) -> StreamJob:
    """Add a query that publishes one JSON record for each record in the source topic.

    `sink` is a `kafka_sink` or a `topic_folders_sink`. Validation always runs in strict mode, so
    every record is routed to one of the two output topics.
    """
    records = topic.subscribe(job.spark, job.checkpoint.path, start)
    validated = validate(parse_records(records), replace(rules, strict=True))
    return job.add(
        "routing", route_records(validated, processed_topic, invalid_topic), sink
    )
