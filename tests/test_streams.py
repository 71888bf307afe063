"""Streams end with the same tables however their input is cut up, reordered or replayed after a crash."""

from __future__ import annotations

import random
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tests.books import write_bucket_objects
from tests.build import timestamp_at, append_to_tables, load, micros, sample
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_output_rows,
)
from tests.together import run_cases_concurrently
from watchtally.streaming import sql
from watchtally.streaming.logs import (
    log_file_tail,
    log_index_stream,
    log_resend_dedup_stream,
)
from watchtally.streaming.metrics import (
    RECEIVED_BYTES,
    alert_episode_stream,
    rule_record_stream,
)
from watchtally.streaming.payroll import payroll_stream_update

STREAMS = {
    payroll_stream_update: ("timesheet_rows", sql.PAYROLL_STREAM_UPDATE_SQL),
    log_index_stream: ("log_lines", sql.LOG_INDEX_STREAM_SQL),
    log_resend_dedup_stream: ("log_lines", sql.LOG_RESEND_DEDUP_STREAM_SQL),
    rule_record_stream: ("metric_samples", sql.RULE_RECORD_STREAM_SQL),
    alert_episode_stream: ("metric_samples", sql.ALERT_EPISODE_STREAM_SQL),
}


def remove_last_commit(out_dir: str) -> None:
    """Leave the progress folder as a crash would that came after the batch's writes and before its commit."""
    latest = max(
        Path(out_dir).glob("progress/*/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    for file in latest.parent.iterdir():
        if file.name.lstrip(".").split(".")[0] == latest.name:
            file.unlink()


@pytest.fixture(scope="module")
def troubled_runs(request, spark, data_dir, tmp_path_factory):
    """Each stream's result and data folder after three shuffled deliveries, with a crash before the last."""
    root = tmp_path_factory.mktemp("streams")

    def run(job):
        folder = root / job.__name__
        table = STREAMS[job][0]
        out_dir = str(folder / "out")
        append_to_tables(
            folder,
            **{name: load(data_dir, name) for name in ("log_inputs", "alert_rules")},
        )
        rows = load(data_dir, table)
        order = random.Random(10).sample(range(rows.num_rows), rows.num_rows)
        most, stragglers = order[:-300], order[-300:]

        job(spark, append_to_tables(folder, **{table: rows.take(most[::2])}), out_dir)
        job(spark, append_to_tables(folder, **{table: rows.take(most[1::2])}), out_dir)
        remove_last_commit(out_dir)
        return (
            job(
                spark,
                append_to_tables(folder, **{table: rows.take(stragglers)}),
                out_dir,
            ),
            folder,
        )

    yield from run_cases_concurrently(request, run)


@pytest.mark.parametrize("job", STREAMS)
def test_shuffled_deliveries_with_a_crash_between_them(troubled_runs, job):
    (result, folder), query = troubled_runs[(job,)].result(), STREAMS[job][1]
    if job is log_resend_dedup_stream:
        # Which copy of a line is kept depends on the order of arrival.
        result = result.drop("event_id", "message")
        query = f"SELECT * EXCLUDE (event_id, message) FROM ({query})"
    assert assert_matches_sql(result, query, folder) > 0


def test_an_episode_grows_across_restarts_and_midnight_and_is_split_by_a_late_sample(
    spark, tmp_path, out_dir
):
    def episodes_after(*samples: dict) -> list[tuple]:
        result = alert_episode_stream(
            spark, append_to_tables(tmp_path, metric_samples=samples), out_dir
        )
        times = collect_rows(result.select("active_at", "fired_at", "resolved_at"))
        return sorted(
            tuple(time and (time - micros(0)) // 60_000_000 for time in row)
            for row in times
        )

    def high(*minutes: int) -> list[dict]:
        return [sample("m", 60 * minute, 9) for minute in minutes]

    rule = {
        "rule_id": 1,
        "metric": "m",
        "matchers": "[]",
        "comparison": ">",
        "threshold": 5.0,
        "for_seconds": 590,
    }
    append_to_tables(tmp_path, alert_rules=[rule])
    assert episodes_after(*high(-6)) == [(-5, None, 0)]
    assert episodes_after(*high(*range(-1, 200, 4))) == [(-5, 5, 205)]
    assert episodes_after(sample("m", 60 * 100, 0)) == [(-5, 5, 101), (104, 114, 205)]
    assert episodes_after(sample("m", 60 * 100 + 1, 9)) == [(-5, 5, 205)]


@pytest.mark.parametrize(
    "job", [rule_record_stream, alert_episode_stream, log_resend_dedup_stream]
)
def test_a_batch_lists_no_day_that_it_does_not_touch(
    spark, tmp_path, out_dir, monkeypatch, job
):
    def arrive(day: int) -> None:
        noon = 86400 * day + 43200
        samples = [
            sample(RECEIVED_BYTES.metric, noon + n, n, job="node-exporter")
            for n in (10, 20)
        ]
        lines = [
            {
                "event_id": day,
                "node": "n",
                "file_path": "/f",
                "byte_offset": 0,
                "ts": timestamp_at(noon),
            }
        ]
        job(
            spark,
            append_to_tables(tmp_path, metric_samples=samples, log_lines=lines),
            out_dir,
        )

    rule = {
        "rule_id": 1,
        "metric": RECEIVED_BYTES.metric,
        "matchers": "[]",
        "comparison": ">",
        "threshold": 5.0,
    }
    append_to_tables(tmp_path, alert_rules=[{**rule, "for_seconds": 0}])
    arrive(0)
    read, listed = DataFrameReader.parquet, []

    def noted(reader, *paths):
        if threading.current_thread() is not threading.main_thread():
            listed.extend(path for path in paths if out_dir in path)
        return read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", noted)
    for _ in range(2):
        arrive(4)
    assert listed and all(path.endswith("day=2024-03-05") for path in listed)


def test_log_files_that_spark_takes_for_hidden_are_read_once(spark, tmp_path, out_dir):
    def arrive(files: dict[str, bytes]):
        return log_file_tail(
            spark,
            str(tmp_path),
            write_bucket_objects(tmp_path / "logs", files),
            out_dir,
        )

    append_to_tables(tmp_path, log_inputs=[{"input_id": 1, "path_glob": "/*/*.log"}])
    arrive(
        {
            "n/log/_x.log": b"one\r\n\nthree",
            "n/log/_a=b.log": b"x\n",
            "n/log/.y.log.crc": b"x",
            "n/log/_e.log": b"",
        }
    )
    counts = arrive(
        {"n/log/_x.log~1": b"four\n", "_m/.cache/z.log": "\ufeffé".encode()}
    )
    expected = [
        ("n", "/log/_x.log", 4, 12),
        ("n", "/log/_a=b.log", 1, 1),
        ("_m", "/.cache/z.log", 1, 2),
    ]
    assert_same_rows(counts.drop("input_id"), expected)


def test_log_files_are_followed_piece_by_piece(spark, tmp_path, out_dir):
    def arrive(files: dict[str, bytes]):
        return log_file_tail(
            spark,
            str(tmp_path),
            write_bucket_objects(tmp_path / "node logs", files),
            out_dir,
        )

    inputs = [
        {"input_id": 1, "path_glob": "/var/log/*.log"},
        {"input_id": 2, "path_glob": "/var/log/a*"},
    ]
    append_to_tables(tmp_path, log_inputs=inputs)
    arrive(
        {
            "n1/var/log/a.log": b"one\n\n",
            "n2/var/log/b +%.log": "é\r\n".encode(),
            "n1/etc/motd": b"unclaimed\n",
        }
    )
    remove_last_commit(out_dir)
    counts = arrive(
        {"n1/var/log/a.log~1": b"three", "n1/var/log/%5Fhidden.log": b"x\n"}
    )
    expected = [(input_id, "n1", "/var/log/a.log", 3, 8) for input_id in (1, 2)]
    expected += [
        (1, "n2", "/var/log/b +%.log", 1, 2),
        (1, "n1", "/var/log/_hidden.log", 1, 1),
    ]
    assert_same_rows(counts, expected)
    assert (2, "/var/log/a.log", "three") in read_output_rows(
        spark, out_dir, "tailed_lines", "input_id", "file_path", "line"
    )


def test_the_stream_itself_keeps_no_name_of_a_log_file(spark, tmp_path, out_dir):
    append_to_tables(tmp_path, log_inputs=[{"input_id": 1, "path_glob": "/*.log"}])
    logs = write_bucket_objects(
        tmp_path / "logs", {f"n/pod-{number}.log": b"line\n" for number in range(200)}
    )
    counts = log_file_tail(spark, str(tmp_path), logs, out_dir)
    assert_same_rows(
        counts, [(1, "n", f"/pod-{number}.log", 1, 4) for number in range(200)]
    )
    (followed,) = Path(out_dir).glob("progress/tailed_lines/sources/0/[0-9]*")
    assert "/pod-" not in followed.read_text()


def test_a_running_tail_finds_new_files(spark, tmp_path, out_dir):
    session = spark.newSession()
    deadline = time.monotonic() + 120
    append_to_tables(tmp_path, log_inputs=[{"input_id": 1, "path_glob": "/*.log"}])
    logs = write_bucket_objects(tmp_path / "logs", {"n/a.log": b"one\n"})
    (tmp_path / "piece").write_bytes(b"two\n")

    def await_batch(number: int) -> None:
        while not Path(out_dir, f"progress/tailed_lines/commits/{number}").exists():
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            log_file_tail, session, str(tmp_path), logs, out_dir, every="1 second"
        )
        try:
            await_batch(0)
            (tmp_path / "piece").rename(Path(logs, "n/a.log~1"))
            await_batch(1)
        finally:
            for stream in session.streams.active:
                stream.stop()
        assert_same_rows(running.result(), [(1, "n", "/a.log", 2, 6)])
