"""Streaming tests covering restarts from a checkpoint and micro-batch replay."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from millrace.plans import catalog
from millrace.plans.ratings import changes, silver
from millrace.plans.stations.feeds import DOCUMENTS_SCHEMA
from millrace.plans.taxi.files import TRIPS_SCHEMA
from millrace.plans.taxi.zones import compute_borough_revenue
from millrace.streaming import batch_log, ratings, stations, trips
from millrace.streaming.runner import Stream, drain
from tests.awkward import make_trip, write_parquet
from tests.helpers import rows


@pytest.fixture
def stream(tmp_path) -> Stream:
    (tmp_path / "source").mkdir()
    directories = (str(tmp_path / name) for name in ("source", "output", "checkpoint"))
    return Stream(*directories, files_per_batch=1, state_partitions=2)


def write_source_file(
    stream: Stream, records: list[tuple], schema: str = TRIPS_SCHEMA
) -> None:
    file_index = len(list(Path(stream.source).iterdir()))
    write_parquet(Path(stream.source, f"{file_index}.parquet"), records, schema)


def delete_last_commit(stream: Stream) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sink writes a batch."""
    commits_dir = Path(stream.checkpoint, "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_with_restart(
    stream: Stream, start_query, records: list[tuple], schema: str = TRIPS_SCHEMA
) -> None:
    write_source_file(stream, records[2::3], schema)
    drain(start_query())
    delete_last_commit(stream)
    write_source_file(stream, records[1::3], schema)
    write_source_file(stream, records[0::3], schema)
    drain(start_query())


def test_only_updated_routes_are_emitted(spark, stream):
    write_source_file(stream, [make_trip(zone=1), make_trip(zone=None, total=None)])
    drain(trips.start_route_updates(spark, stream))
    delete_last_commit(stream)
    write_source_file(
        stream, [make_trip(zone=1), make_trip(zone=1), make_trip(zone=None, fare=0.0)]
    )
    drain(trips.start_route_updates(spark, stream))

    assert rows(spark.read.parquet(f"{stream.output}/batch_id=1")) == [(1, 2, 3, 36.0)]
    totals_df = trips.read_route_totals(spark, stream.output)
    assert rows(totals_df) == [(None, 2, 1, None, 1), (1, 2, 3, 36.0, 2)]


def test_hourly_windows_are_emitted_once_and_late_trips_are_dropped(spark, stream):
    def ingest_and_read_windows(*pickups: str) -> list[tuple]:
        write_source_file(
            stream, [make_trip(pickup, month="2024-03") for pickup in pickups]
        )
        drain(trips.start_window_totals(spark, stream))
        closed_windows_df = trips.read_window_totals(spark, stream.output)
        return rows(closed_windows_df.select("window_start", "n_trips"))

    # The 2071 outlier must not advance the watermark. DST skips 02:00 on 2024-03-10 in the session time zone.
    first_batch = [
        "1969-12-31 23:10",
        "2024-03-10 02:30",
        "2024-03-10 03:59:59",
        "2024-03-10 05:00",
    ]
    initial_windows = [(datetime(1969, 12, 31, 23), 1), (datetime(2024, 3, 10, 2), 1)]
    assert (
        ingest_and_read_windows(*first_batch, "2071-01-01 00:00", None)
        == initial_windows
    )
    second_batch = ["2024-03-10 02:45", "2024-03-10 03:00", "2024-03-10 07:59:59"]
    assert ingest_and_read_windows(*second_batch) == [
        *initial_windows,
        (datetime(2024, 3, 10, 3), 2),
    ]


def test_stream_reads_monthly_files_with_published_schema(spark, stream):
    source_schema = (
        "tpep_pickup_datetime timestamp_ntz, PULocationID int, total_amount double"
    )
    records = [(datetime(2024, 1, 1, hour), 7, 12.0) for hour in (8, 20)]
    write_parquet(Path(stream.source, "trips_2024-01.parquet"), records, source_schema)
    drain(trips.start_window_totals(spark, stream))
    closed_windows_df = trips.read_window_totals(spark, stream.output)
    assert rows(closed_windows_df) == [(datetime(2024, 1, 1, 8), 7, 1, 12.0)]


def test_out_of_order_change_does_not_overwrite_newer_record(spark, table, stream):
    silver.store_ratings(
        table([(1, 1, 3.0, 0), (2, 1, 3.0, 0)], silver.RAW_RATINGS_SCHEMA),
        stream.output,
    )
    older_ts = datetime(2025, 1, 1)
    newer_ts = datetime(2025, 1, 2)
    change_records = [
        (1, 1, 5.0, 0, older_ts),
        (3, 1, 2.0, 10**9, older_ts),
        (1, 1, 1.0, 0, newer_ts),
    ]
    run_with_restart(
        stream,
        lambda: ratings.start_rating_merges(spark, stream),
        change_records,
        changes.RAW_CHANGES_SCHEMA,
    )
    assert rows(changes.read_merged_ratings(spark, stream.output)) == [
        (1, 1, 0, 1.0, 1970, newer_ts, "updated"),
        (2, 1, 0, 3.0, 1970, None, "kept"),
        (3, 1, 10**9, 2.0, 2001, older_ts, "inserted"),
    ]


def test_readers_skip_uncommitted_batch(spark, stream):
    write_source_file(stream, [(1,)], "n int")
    drain(stream.publish_updates(stream.watch(spark, "n int"), ["n"]))
    write_parquet(Path(stream.output, "batch_id=1", "part.parquet"), [(2,)], "n int")
    assert rows(batch_log.read_latest_batch(spark, stream.output, "n int")) == [(1,)]
    assert rows(batch_log.read_latest_rows(spark, stream.output, "n int", ["n"])) == [
        (1, 1)
    ]


def test_long_running_stream_expires_old_batches_and_reads_from_snapshot(spark, stream):
    stream = replace(stream, batches_per_snapshot=2, state_partitions=1)
    for zones in ([1, 2], [1] * 7):
        for zone in zones:
            write_source_file(stream, [make_trip(zone=zone)])
        drain(trips.start_route_updates(spark, stream))
        delete_last_commit(stream)

    totals_df = trips.read_route_totals(spark, stream.output)
    assert rows(totals_df) == [(1, 2, 8, 96.0, 8), (2, 2, 1, 12.0, 1)]
    scanned_dirs = {
        file.partition("/output/")[2].rpartition("/")[0]
        for file in totals_df.inputFiles()
    }
    assert scanned_dirs == {"_snapshots/batch_id=7", "batch_id=8"}
    retained_batch_ids = sorted(
        int(batch_dir.name[-1]) for batch_dir in Path(stream.output).glob("batch_id=*")
    )
    assert retained_batch_ids == [0, 1, 5, 6, 7, 8]


def test_batch_writes_only_updated_stations(spark, table, stream):
    for poll, station_ids in enumerate([(1, 2, 3), (2,)]):
        entries = [
            {"station_id": station_id, "last_reported": poll}
            for station_id in station_ids
        ]
        payload = json.dumps({"data": {"stations": entries}})
        write_source_file(
            stream, [(poll, "station_status", None, payload)], DOCUMENTS_SCHEMA
        )
        drain(stations.start_availability(spark, stream, table([], DOCUMENTS_SCHEMA)))
    assert rows(
        spark.read.parquet(f"{stream.output}/batch_id=1").select("station_id")
    ) == [(2,)]
    availability_df = stations.read_availability(spark, stream.output)
    assert rows(availability_df.select("station_id", "last_reported")) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
