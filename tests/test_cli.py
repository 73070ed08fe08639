from __future__ import annotations

import json
import os
import signal
from datetime import timedelta

import pytest

from heatsieve import SensorStore, cli
from heatsieve.plans.catalog import QUERIES
from heatsieve.session import build_session_config
from heatsieve.streaming import sinks
from heatsieve.streaming.progress import ProgressLog
from tests.support.builders import GrowingTopic, at, message
from tests.support.compare import collect_rows, collect_tuples
from tests.support.plans import settings


@pytest.fixture
def heatsieve(spark, tmp_path):
    """Yield a CLI runner that expands @ to a temporary directory containing sample events."""
    (tmp_path / "files").mkdir()
    lines = [
        message(),
        "",
        message(at(7), temperature=70),
        message(event_time="noon"),
        "broken",
    ]
    (tmp_path / "files" / "events.json").write_text("\n".join(lines))
    with settings(spark, build_session_config()):
        yield lambda command: cli.main(command.replace("@", f"{tmp_path}/").split())


def test_end_to_end_from_files_through_topic_to_all_outputs(
    spark, heatsieve, tmp_path, capsys
):
    heatsieve("feed --files @files --topic-folder @topic")
    assert "sent 4 messages, 0 failed" in capsys.readouterr().out
    heatsieve(
        "run --topic-folder @topic --start earliest --once --checkpoint @saved --output @out"
        " --progress-log @progress --max-temperature 80 --window 10m"
    )
    assert collect_tuples(SensorStore(spark, f"{tmp_path}/out").account()) == [
        ("country_agg", "valid", 1, 2, 45.0),
        ("device_temp_agg", "valid", 1, 2, 45.0),
        ("invalid_events", "invalid_event_time", 1, 1, None),
        ("invalid_events", "malformed_json", 1, 1, None),
        ("valid_events", "valid", 2, 2, 45.0),
    ]
    progress_df = (
        ProgressLog(spark, f"{tmp_path}/progress").read().filter("input_rows > 0")
    )
    assert collect_tuples(progress_df, "query_name", "input_rows") == [
        ("sensor_events", 4),
        ("sensor_windows", 2),
    ]

    heatsieve(
        "route --topic-folder @topic --start earliest --once --checkpoint @at --output @on"
    )
    topic_counts_df = spark.read.parquet(f"{tmp_path}/on").groupBy("topic").count()
    assert collect_tuples(topic_counts_df) == [
        ("invalid-events", 3),
        ("processed-events", 1),
    ]


def test_stored_readings_are_backfilled_and_compacted_between_runs(
    spark, heatsieve, tmp_path, capsys
):
    run_command = "run --files @files --once --checkpoint @saved --output @out"
    heatsieve(run_command)
    (tmp_path / "lost.json").write_text(
        "\n".join([message(), message(at(days=-1)), "broken"])
    )
    heatsieve(
        "backfill --files @lost.json --readings @out/valid_events --rejected @rejected"
    )
    (tmp_path / "files" / "more.json").write_text(message(at(1)))
    heatsieve(run_command)
    heatsieve("compact --output @out")
    assert "inserted 1 readings, rejected 1 lines" in capsys.readouterr().out
    heatsieve("superseded @out/valid_events")
    assert [path[-6:] for path in capsys.readouterr().out.split()] == [
        "0-to-0",
        "1-to-1",
    ]
    compacted_df = SensorStore(spark, f"{tmp_path}/out").tables["valid_events"].read()
    assert collect_tuples(compacted_df, "event_timestamp") == [
        (at(days=-1),),
        (at(),),
        (at(1),),
    ]
    assert len(compacted_df.inputFiles()) == 2


@pytest.mark.parametrize("number", [signal.SIGINT, signal.SIGTERM])
def test_signal_stops_long_running_job_gracefully(
    spark, heatsieve, monkeypatch, number
):
    def make_signaling_sink(output: str):
        def write(batch_df, _batch_id):
            if batch_df.count() and output == "valid_events":
                os.kill(os.getpid(), number)

        return write

    original_handler = signal.getsignal(number)
    monkeypatch.setattr(sinks, "console_view", make_signaling_sink)
    heatsieve("run --files @files --checkpoint @saved --console")
    assert spark.streams.active == []
    assert signal.getsignal(number) is original_handler


def test_long_running_job_publishes_only_records_arriving_after_startup(
    spark, heatsieve, tmp_path, monkeypatch
):
    topic = GrowingTopic(spark, tmp_path / "topic")
    topic.send(message(device_id="before the start"))
    pending_batches = [
        [message(temperature=10), "broken"],
        [message(at(1), temperature=30)],
    ]
    published = {
        "processed-events": [],
        "invalid-events": [],
        "devices": [],
        "country_agg": [],
    }

    def fake_write(_sink, records_df) -> None:
        """Capture published records and send the next batch once the current one is fully processed."""
        for record in collect_rows(records_df):
            published[record["topic"]].append(json.loads(record["value"]))
        if len(published["country_agg"]) == 2:
            os.kill(os.getpid(), signal.SIGTERM)
        elif len(published["country_agg"]) + len(pending_batches) == 2:
            topic.send(*pending_batches.pop(0))

    monkeypatch.setattr(cli, "build_session", lambda kafka: spark)
    monkeypatch.setattr(sinks.NativeSink, "write", fake_write)
    heatsieve(
        "run --topic-folder @topic --checkpoint @saved --trigger 1s"
        " --publish-to broker.invalid --output-topic device_temp_agg=devices"
    )
    assert [row["temperature"] for row in published["processed-events"]] == [10, 30]
    assert [row["raw_message"] for row in published["invalid-events"]] == ["broken"]
    for windows in (published["devices"], published["country_agg"]):
        assert [row["avg_temperature"] for row in windows] == [10, 20]


def test_query_command_writes_or_prints_result(
    spark, heatsieve, datasets, tmp_path, capsys
):
    heatsieve(
        f"query country_allowlist --data {datasets}/sf0.001 --work @work --output @result"
    )
    assert spark.read.parquet(f"{tmp_path}/result").filter("allowed").count() > 0
    assert {path.name for path in tmp_path.glob("work/*/*/allowed=*")} == {
        "allowed=false",
        "allowed=true",
    }
    heatsieve(f"query country_5m --data {datasets}/sf0.001")
    assert "avg_temperature" in capsys.readouterr().out


def test_queries_command_lists_every_query_with_description(capsys):
    cli.main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_every_query_is_documented(pytestconfig):
    docs = (pytestconfig.rootpath / "docs" / "queries.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}`" not in docs] == []


def test_kafka_connector_is_optional_and_matches_spark_version(spark):
    assert "spark.jars.packages" not in build_session_config()
    assert build_session_config(kafka=True)["spark.jars.packages"].endswith(
        f"_2.13:{spark.version}"
    )


def test_run_command_defaults():
    options = cli.build_parser().parse_args("run --brokers b --checkpoint c".split())
    assert (options.topic, options.start, options.once) == (
        "raw-events",
        "latest",
        False,
    )
    assert options.trigger == timedelta(seconds=15)
    assert (options.window, options.watermark) == (
        timedelta(minutes=5),
        timedelta(minutes=10),
    )
    assert cli.position("0:12,3:9") == {0: 12, 3: 9}


@pytest.mark.parametrize(
    "command",
    [
        "run --brokers b --checkpoint c",
        "run --brokers b --files f --checkpoint c --console",
        "run --brokers b --checkpoint c --console --trigger 15",
        "run --brokers b --checkpoint c --console --start yesterday",
        "run --brokers b --checkpoint c --console --output-topic nothing=t",
        "route --topic-folder t --checkpoint c",
        "query nothing --data d",
    ],
)
def test_exits_on_invalid_arguments(command):
    with pytest.raises(SystemExit):
        cli.main(command.split())


def test_state_command_exports_state_of_stopped_job(spark, heatsieve, tmp_path):
    heatsieve("run --files @files --once --checkpoint @saved --output @out")
    heatsieve("state --checkpoint @saved --output @held")
    state_df = spark.read.parquet(f"{tmp_path}/held")
    expected = [(None, "France", 1), ("d1", None, 1)]
    assert collect_tuples(state_df, "device_id", "country", "event_count") == expected


def test_outputs_are_written_to_configured_database_tables(heatsieve, monkeypatch):
    row_counts = {}

    def make_counting_sink(_database, table, *_keys):
        def write(batch_df, _batch_id):
            row_counts[table] = row_counts.get(table, 0) + batch_df.count()

        return write

    monkeypatch.setattr(cli.Database, "appender", make_counting_sink)
    monkeypatch.setattr(cli.Database, "upserter", make_counting_sink)
    heatsieve(
        "run --files @files --once --checkpoint @saved --jdbc-url jdbc:made-up"
        " --output-table country_agg=countries --output-table valid_events=readings"
    )
    assert row_counts == {
        "readings": 1,
        "invalid_events": 3,
        "device_temp_agg": 1,
        "countries": 1,
    }
