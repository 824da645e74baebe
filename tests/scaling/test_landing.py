"""Landing streams records to files without buffering a task's records for a sort."""

import pytest

from kerbside.model import ENVIRONMENT_PREFIX
from kerbside.plans.deliveries.landing import READINGS, LandingZone
from tests.builders import make_envelope, make_reading, collect_sorted_rows, table
from tests.examples import at


def make_deliveries_df(spark, feed_id):
    # The truncated file is synthetic.
    payloads = [
        make_envelope(make_reading(at(1).isoformat(), "NO2", feed_id)),
        make_envelope(),
        '{"sensordata": [',
    ]
    rows = [
        (feed_id, f"{ENVIRONMENT_PREFIX}{n}.json", at(2), payload)
        for n, payload in enumerate(payloads)
    ]
    return table(spark, "delivery_files", rows).coalesce(1)


@pytest.fixture
def mixed_zone(spark, tmp_path, monkeypatch):
    """Return a landing zone with two runs, only the first of which is partitioned by outcome."""
    legacy_zone, zone = (LandingZone(spark, str(tmp_path), READINGS) for _ in range(2))
    original_write = legacy_zone._unpacked.write
    monkeypatch.setattr(
        legacy_zone._unpacked,
        "write",
        lambda df, run_id, *_: original_write(df, run_id, ["outcome"]),
    )
    legacy_zone.land(make_deliveries_df(spark, 1))
    zone.land(make_deliveries_df(spark, 2))
    return zone


def test_task_writes_all_outcomes_to_one_file_and_partitioned_runs_stay_readable(
    mixed_zone, tmp_path
):
    assert len(list(tmp_path.glob("readings/records/**/batch=1/**/*.parquet"))) == 1
    assert collect_sorted_rows(mixed_zone.records(), "feed_id", "reading") == [
        (1, 1.0),
        (2, 2.0),
    ]
    assert collect_sorted_rows(mixed_zone.quarantine()) == [
        (feed_id, f"{ENVIRONMENT_PREFIX}2.json") for feed_id in (1, 2)
    ]
