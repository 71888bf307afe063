"""Tests for the sample store, retention and topic decoding. Valid and corrupt messages are synthetic."""

from __future__ import annotations

import math
import random
import re
from itertools import product
from pathlib import Path

import pytest

from tests.build import as_json, timestamp_at, append_to_tables, load, micros, sample
from tests.compare import assert_same_rows, collect_rows, read_output_rows
from watchtally.plans.ingest.retention import retained_samples, sample_retention
from watchtally.plans.ingest.scrapes import (
    relabel_drop_samples,
    sample_store_load,
    scrape_ingest,
)
from watchtally.plans.ingest.topics import latest_fields, topic_latest_schema_read
from watchtally.sinks.samples import SampleStore

DAY = 86400


def make_scrape(
    scrape_id: int, seconds: float, *samples: dict, **target_labels: str
) -> dict:
    sample_records = [
        {"metric": "m", "reading": "1", **overrides} for overrides in samples
    ]
    json_columns = {
        "target_labels": as_json({"__address__": "host:1", **target_labels}),
        "samples": as_json(sample_records),
    }
    return {
        "scrape_id": scrape_id,
        "cluster": "c",
        "scraped_at": timestamp_at(seconds),
        **json_columns,
    }


def test_store_deduplicates_samples_and_prunes_partitions(spark, tmp_path, out_dir):
    scrapes = [
        make_scrape(1, 0, {}, {"reading": "2"}, {"metric": "n"}, {"metric": "9lives"}),
        make_scrape(2, DAY, {"reading": "-Inf"}),
        make_scrape(3, 2 * DAY, {"ts": "2024-03-01T12:00:00.000000Z"}),
    ]
    input_dir = append_to_tables(tmp_path, scrape_results=scrapes * 2)
    for _ in range(2):
        sample_store_load(spark, input_dir, out_dir)
    expected = [
        ("m", micros(0), 1.0),
        ("n", micros(0), 1.0),
        ("m", micros(DAY), -math.inf),
    ]
    assert_same_rows(
        read_output_rows(spark, out_dir, "samples", "metric", "ts", "value"), expected
    )
    rejected = read_output_rows(
        spark, out_dir, "refused_samples", "scrape_id", "sample_number", "verdict"
    )
    assert_same_rows(
        rejected, [(1, 2, "duplicate"), (1, 4, "invalid"), (3, 1, "out_of_order")]
    )

    for file in Path(out_dir, "samples").rglob("part-*"):
        if file.parts[-3:-1] != ("metric=m", "sample_day=2024-03-02"):
            file.write_bytes(b"reading this file would fail")
    scanned_df = SampleStore(spark, f"{out_dir}/samples").scan(
        "m", start=timestamp_at(DAY), end=timestamp_at(DAY + 60)
    )
    assert collect_rows(scanned_df.select("value")) == [(-math.inf,)]


def test_target_label_collisions_keep_series_distinct(spark, tmp_path):
    samples = [
        {"labels": {"job": "own"}},
        {"labels": {"exported_job": "own"}},
        {"metric": "container_spec_cpu_shares"},
    ]
    pod_labels = {
        "__meta_kubernetes_pod_name": "p",
        "__meta_kubernetes_pod_label_component": "web",
    }
    stored_df = scrape_ingest(
        spark,
        append_to_tables(
            tmp_path, scrape_results=[make_scrape(1, 0, *samples, **pod_labels)]
        ),
    )
    target_labels = "instance=host:1,job=web,kubernetes_pod_name=p"
    expected = [
        f"component=web,{name}=own,{target_labels}"
        for name in ("exported_job", "exported_exported_job")
    ]
    assert_same_rows(stored_df.select("label_text"), zip(expected))


def test_loads_drop_rules_from_file(spark, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        as_json([{"action": "keep", "source_labels": ["__name__"], "regex": "n"}])
    )
    input_dir = append_to_tables(
        tmp_path, scrape_results=[make_scrape(1, 0, {}, {"metric": "n"})]
    )
    assert collect_rows(relabel_drop_samples(spark, input_dir, str(rules_path))) == [
        (1, 2, "n", "1")
    ]


def test_incremental_loads_match_full_load(spark, tmp_path, out_dir):
    times = ["00:01:00", "00:00:30", "00:01:00", "00:02:00"]
    scrapes = [
        make_scrape(n, 600 * n, {"ts": f"2024-03-01T{time}.000000Z"})
        for n, time in enumerate(times, 1)
    ]
    full_load_rows = collect_rows(
        sample_store_load(
            spark, append_to_tables(tmp_path / "all", scrape_results=scrapes)
        )
    )
    assert [row[-1] for row in sorted(full_load_rows)] == [
        "stored",
        "out_of_order",
        "duplicate",
        "stored",
    ]

    batch_dirs = [
        append_to_tables(tmp_path / str(n), scrape_results=batch)
        for n, batch in enumerate((scrapes[:1], scrapes[1:]))
    ]
    assert_same_rows(
        [
            row
            for batch_dir in batch_dirs
            for row in collect_rows(sample_store_load(spark, batch_dir, out_dir))
        ],
        full_load_rows,
    )
    assert_same_rows(
        sample_store_load(spark, str(tmp_path / "all"), out_dir), full_load_rows
    )
    assert_same_rows(
        read_output_rows(spark, out_dir, "samples", "scrape_id"), [(1,), (4,)]
    )
    assert_same_rows(
        read_output_rows(spark, out_dir, "refused_samples", "scrape_id"), [(2,), (3,)]
    )


def test_ingest_accepts_relayed_scrapes_and_rejects_out_of_order_samples(
    spark, tmp_path, out_dir
):
    first_dir = append_to_tables(
        tmp_path / "first", scrape_results=[], relay_scrapes=[make_scrape(1, 60, {})]
    )
    assert scrape_ingest(spark, first_dir, out_dir).count() == 1
    second_dir = append_to_tables(
        tmp_path / "second",
        scrape_results=[make_scrape(2, 30, {}), make_scrape(3, 90, {})],
    )
    assert collect_rows(scrape_ingest(spark, second_dir, out_dir).select("ts")) == [
        (micros(90),)
    ]


def test_retention_keeps_only_unexpired_samples_and_is_idempotent(
    spark, tmp_path, out_dir
):
    times = [-3 * DAY, 99.999999, 100, 5 * DAY, 10 * DAY + 100]
    input_dir = append_to_tables(
        tmp_path, metric_samples=[sample("m", time, math.nan) for time in times] * 2
    )
    report = collect_rows(sample_retention(spark, input_dir, out_dir))
    assert [sum(row[column] for row in report) for column in (2, 3)] == [3, 2]
    assert_same_rows(
        read_output_rows(spark, out_dir, "retained_samples", "ts"),
        zip(map(micros, times[2:])),
    )

    files_before = sorted(Path(out_dir).rglob("*"))
    assert_same_rows(sample_retention(spark, input_dir, out_dir), report)
    assert sorted(Path(out_dir).rglob("*")) == files_before

    append_to_tables(tmp_path, metric_samples=[sample("m", 11 * DAY, 1)])
    assert_same_rows(
        sample_retention(spark, input_dir, out_dir), sample_retention(spark, input_dir)
    )
    assert_same_rows(
        retained_samples(spark, out_dir).read().select("ts"),
        zip(map(micros, [*times[3:], 11 * DAY])),
    )


def encode(*fields: bytes) -> bytes:
    payload = b""
    for field in fields:
        zigzag = 2 * len(field)
        while zigzag > 127:
            payload = payload + bytes([zigzag & 127 | 128])
            zigzag = zigzag >> 7
        payload += bytes([zigzag]) + field
    return payload


def decode(version: int | None, payload: bytes | None) -> list[str] | None:
    buffer, fields = list(payload or b""), []
    try:
        while buffer:
            zigzag = shift = 0
            while (byte := buffer.pop(0)) > 127:
                zigzag, shift = zigzag | (byte & 127) << shift, shift + 7
            length, is_negative = divmod(zigzag | byte << shift, 2)
            if is_negative or length > len(buffer):
                return None
            fields.append(bytes(buffer[:length]).decode())
            del buffer[:length]
    except (IndexError, UnicodeDecodeError):
        return None
    return fields[:2] if len(fields) == {0: 3, 1: 2}.get(version) else None


def test_decodes_messages_with_latest_schema(spark, data_dir, tmp_path):
    rng = random.Random(6)
    field_values = [
        b"",
        b"a",
        "é\U0001f600".encode(),
        b"\x00",
        b"x" * 64,
        b"y" * 9000,
        b"\xff",
        b"\xed\xa0\x80",
        b"\xc0\x80",
    ]
    payloads = [
        encode(*rng.choices(field_values, k=rng.randrange(5))) for _ in range(400)
    ]
    payloads += [payload[:-1] for payload in payloads[:80]] + [
        rng.randbytes(rng.randrange(6)) for _ in range(200)
    ]
    payloads += [
        None,
        b"\x01\x00",
        b"\x80\x00\x00",
        b"\xfe" + b"\xff" * 8 + b"\x01\x00",
        b"\xfe\xff\xff\xff\x0f\x00",
    ]
    messages = load(data_dir, "topic_messages").to_pylist()
    for payload, version in product(payloads, (0, 1, 2, None)):
        messages.append(
            {
                **messages[0],
                "message_id": -len(messages),
                "schema_version": version,
                "payload": payload,
            }
        )

    expected = {}
    for message in messages:
        fields = decode(message["schema_version"], message["payload"])
        metadata = (message["message_id"], message["topic"], message["schema_version"])
        expected[message["message_id"]] = (
            *metadata,
            fields is not None,
            *(fields or (None, None)),
        )
    assert_same_rows(
        topic_latest_schema_read(
            spark, append_to_tables(tmp_path, topic_messages=messages)
        ),
        expected.values(),
    )


def test_rejects_backward_incompatible_schema():
    with pytest.raises(ValueError, match="version 0, which lacks route"):
        latest_fields({0: ("sender",), 1: ("sender", "route")})
