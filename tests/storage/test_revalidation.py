from __future__ import annotations

import pytest

from heatsieve import Rules
from heatsieve.storage.revalidation import ValidatedHistory
from heatsieve.storage.upkeep import CleanArchive
from tests.support.builders import make_dataframe
from tests.support.compare import collect_tuples

EVENT_TIME = "2025-05-31T08:15:02.25"
NEW_RULES = Rules(min_temperature=-30, max_temperature=85)


@pytest.fixture
def history(spark, tmp_path) -> ValidatedHistory:
    events = [
        ("boiler", EVENT_TIME, 85.0, "Peru"),
        ("freezer", EVENT_TIME, -40.0, "Peru"),
        ("misspelt", EVENT_TIME, 70.0, "P3ru"),
        *(
            ("mixed", EVENT_TIME, temperature, "Peru")
            for temperature in (-31.0, 10.0, 70.0, 70.0)
        ),
        ("room", EVENT_TIME, 20.0, "Peru"),
    ]
    schema = "device_id string, event_time string, temperature double, country string"
    ValidatedHistory(spark, str(tmp_path)).start_with(
        make_dataframe(spark, events, schema)
    )
    return ValidatedHistory(spark, str(tmp_path))


def assert_revalidated(history: ValidatedHistory) -> None:
    assert collect_tuples(history.windows().drop("window_start", "window_end")) == [
        ("boiler", 85.0, 1, 1, 0),
        ("mixed", 50.0, 3, 2, 1),
        ("room", 20.0, 1, 0, 0),
    ]
    assert history.archive.readings().count() == 5
    assert collect_tuples(history.archive.quarantine()) == [
        ("freezer", EVENT_TIME, -40.0, "Peru", "temperature_out_of_range"),
        ("misspelt", EVENT_TIME, 70.0, "P3ru", "invalid_country_format"),
        ("mixed", EVENT_TIME, -31.0, "Peru", "temperature_out_of_range"),
    ]


def test_revalidation_restores_and_quarantines_rows_idempotently(history, tmp_path):
    history.revalidate(NEW_RULES)
    assert_revalidated(history)
    paths_before = set(tmp_path.rglob("*"))
    history.revalidate(NEW_RULES)
    assert set(tmp_path.rglob("*")) == paths_before


def test_revalidation_can_be_retried_after_archive_rebuild_fails(history, monkeypatch):
    def fail(*_arguments):
        raise OSError("the storage is down")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(CleanArchive, "rebuild", fail)
        history.revalidate(NEW_RULES)
    history.revalidate(NEW_RULES)
    assert_revalidated(history)
