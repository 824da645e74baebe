"""Readings are deduplicated with a single shuffle."""

from kerbside.session import MAX_BROADCAST_BYTES
from kerbside.streaming.readings import DistinctReadings
from tests.builders import collect_sorted_rows, table
from tests.examples import at, to_numbered_rows, measured
from tests.scaling.plans import get_shuffle_partition_counts


def test_batch_is_shuffled_once_even_when_hour_list_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    session, shuffle_counts = spark.newSession(), []
    session.conf.set(MAX_BROADCAST_BYTES, "500")
    job = DistinctReadings(session, str(tmp_path))
    original_write = job._readings.write

    def write_spy(df, *args):
        shuffle_counts.append(len(get_shuffle_partition_counts(df)))
        original_write(df, *args)

    monkeypatch.setattr(job._readings, "write", write_spy)
    for batch_id, hours in enumerate([range(48), [*range(20, 72), 71]]):
        records = table(
            session,
            "env_readings",
            to_numbered_rows(*[measured(at(hour), 1) for hour in hours]),
        )
        job.store(job.transform(records), batch_id)
    assert shuffle_counts == [1, 1]
    assert collect_sorted_rows(job.result(), "event_time") == [
        (at(hour),) for hour in range(72)
    ]
