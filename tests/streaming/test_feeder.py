from __future__ import annotations

import pytest

from heatsieve import AppendTable, FolderTopic
from heatsieve.sources.dataset import TABLE_SCHEMAS
from heatsieve.streaming.feeder import (
    FeedError,
    feed_broker,
    feed_folder,
    assign_message_positions,
)
from tests.support.brute_force import group_by
from tests.support.builders import make_dataframe
from tests.support.compare import collect_rows, collect_tuples
from tests.support.plans import get_physical_plan

FILES, LINES = range(7), range(1, 41)
EXPECTED_MESSAGES_BY_FILE = {
    f"{file}": [f"{file} {line}" for line in LINES if line % 4] for file in FILES
}
MESSAGE_COUNT = sum(map(len, EXPECTED_MESSAGES_BY_FILE.values()))


@pytest.fixture
def lines(spark):
    rows = [
        (file, n, f" {file} {n}" if n % 4 else "\t") for file in FILES for n in LINES
    ]
    return make_dataframe(spark, reversed(rows), TABLE_SCHEMAS["event_file_lines"])


def group_by_file(messages) -> dict[str, list[str]]:
    return group_by(messages, lambda text: text.split()[0], str)


@pytest.mark.parametrize(
    ("group", "count", "first"),
    [("file_id", "send_order", 1), ("msg_partition", "position", 0)],
)
def test_sequence_numbers_are_contiguous_across_blocks(lines, group, count, first):
    rows = collect_tuples(
        assign_message_positions(lines, block_bits=2), group, count, "raw_message"
    )
    assert group_by_file(text for *_, text in rows) == EXPECTED_MESSAGES_BY_FILE
    for positions in group_by(rows, lambda row: row[0], lambda row: row[1]).values():
        assert positions == list(range(first, first + len(positions)))


def test_second_feed_continues_from_last_offsets(spark, lines, output):
    for _ in range(2):
        assert feed_folder(lines, AppendTable(spark, output)) == (MESSAGE_COUNT, 0)
    sent = collect_tuples(
        FolderTopic(output).read(spark), "msg_partition", "msg_offset", "msg_key"
    )
    assert {key for *_, key in sent} == {None}
    for offsets in group_by(sent, lambda row: row[0], lambda row: row[1]).values():
        assert offsets == list(range(len(offsets)))


def test_batches_preserve_per_file_order_and_use_partition_pruning(lines):
    batches = []
    assert (feed_broker(lines, batches.append, wave_size=12), len(batches)) == (
        (MESSAGE_COUNT, 0),
        3,
    )
    sent = [row for batch_df in batches for row in collect_rows(batch_df)]
    assert (
        group_by_file(row["value"].decode() for row in sent)
        == EXPECTED_MESSAGES_BY_FILE
    )
    assert len({(row["value"].split()[0], row["partition"]) for row in sent}) == len(
        FILES
    )
    assert "PartitionFilters: [isnotnull(wave" in get_physical_plan(batches[1])


def test_large_message_is_passed_to_sender(spark):
    large_df = make_dataframe(
        spark, [(99, 1, "x" * 2_000_000)], TABLE_SCHEMAS["event_file_lines"]
    )
    batches = []
    assert feed_broker(large_df, batches.append) == (1, 0)
    assert [len(row["value"]) for row in collect_rows(*batches)] == [2_000_000]


def test_send_failure_aborts_feed_and_reports_position(lines):
    responses = iter([None])
    with pytest.raises(FeedError, match="from its message number 13 on") as exc_info:
        feed_broker(lines, lambda _batch_df: next(responses), wave_size=12)
    assert exc_info.value.report == (12 * len(FILES), MESSAGE_COUNT - 12 * len(FILES))
