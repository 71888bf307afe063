"""Tests for log job outputs, using synthetic log lines."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.build import timestamp_at, append_to_tables
from tests.compare import assert_same_rows, collect_rows, read_output_rows
from watchtally.plans.logs.shipping import (
    log_index_daily,
    log_input_coverage,
    log_ship_tag_enrich,
)

CONTAINER_ID = "c" * 64
SHOP_LOG_PATH = f"/var/log/containers/shop-{CONTAINER_ID}.log"
STRUCTURED_LOG_LINE = '2024-03-01T00:00:00Z caller=a.go level=info name=n index=-3 component="x y" file=f group=g msg="a "b""'


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    lines = [
        (SHOP_LOG_PATH, 0, f"noise {STRUCTURED_LOG_LINE} tail"),
        (SHOP_LOG_PATH, -1, STRUCTURED_LOG_LINE.replace("level=info", "level=42")),
        ("/var/log/host.log", 0, STRUCTURED_LOG_LINE),
        ("/elsewhere.log", 0, None),
    ]
    inputs = [
        ("/var/log/containers/shop-*.log", '["shop","kubernetes-container"]'),
        ("/var/log/*", None),
        ("/idle", "[]"),
    ]
    base_container = {"container_id": CONTAINER_ID, "node": "n", "image": "i"}
    return append_to_tables(
        tmp_path_factory.mktemp("logs"),
        log_lines=[
            {
                "event_id": n,
                "node": "n",
                "file_path": path,
                "byte_offset": n,
                "ts": timestamp_at(seconds),
                "message": message,
            }
            for n, (path, seconds, message) in enumerate(lines)
        ],
        log_inputs=[
            {"input_id": n, "path_glob": glob, "tags": tags}
            for n, (glob, tags) in enumerate(inputs)
        ],
        pod_containers=[
            {
                **base_container,
                "resource_version": 1,
                "namespace": "old",
                "pod_ip": "192.0.2.1",
            },
            *[
                {
                    **base_container,
                    "resource_version": 2,
                    "namespace": "new",
                    "labels": '{"app":"shop"}',
                }
            ]
            * 2,
        ],
    )


def test_enriches_events_with_latest_metadata_struct(spark, folder, out_dir):
    log_ship_tag_enrich(spark, folder, out_dir)
    nested_fields = ["workload.namespace", "workload.pod_ip", "workload.app"]
    expected = [
        (0, "new", None, "shop"),
        (1, "new", None, "shop"),
        (2, None, None, None),
    ]
    assert_same_rows(
        read_output_rows(spark, out_dir, "shipped_events", "event_id", *nested_fields),
        expected,
    )


def test_partitions_documents_by_output_and_index(spark, folder, out_dir):
    result_df = log_index_daily(spark, folder, out_dir)
    assert collect_rows(
        result_df.where("parsed").select(
            "log_index", "log_component", "log_message", "message"
        )
    ) == [("-3", "x y", 'a "b"', None)]
    partitions = {
        "/".join(file.parts[-3:-1]): pq.ParquetFile(file).read()
        for file in Path(out_dir).rglob("part-*")
    }
    assert {
        partition: table["message"].to_pylist()
        for partition, table in partitions.items()
    } == {
        "output=container/index_name=logstash_shop_2024.03.01": [None],
        "output=container/index_name=logstash_shop_2024.02.29": [
            STRUCTURED_LOG_LINE.replace("level=info", "level=42")
        ],
        "output=default/index_name=logstash_default_2024.03.01": [STRUCTURED_LOG_LINE],
    }
    assert all("index_name" not in table.column_names for table in partitions.values())


def test_coverage_reports_idle_inputs_and_writes_unparsed_lines(spark, folder, out_dir):
    expected = [
        (0, 2, 1, 1, 1),
        (1, 1, 1, 0, None),
        (2, 0, 0, 0, None),
        (None, 1, 1, 0, None),
    ]
    assert_same_rows(log_input_coverage(spark, folder, out_dir), expected)
    assert read_output_rows(spark, out_dir, "unparsed_lines", "message") == [
        (STRUCTURED_LOG_LINE.replace("level=info", "level=42"),)
    ]
