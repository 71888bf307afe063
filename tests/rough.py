"""Build a fuzzed copy of the test tables, with the malformed rows that occasionally appear in real exports."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from pathlib import Path

from tests.build import as_json, append_to_tables, load
from watchtally.sources.tables import SCHEMAS

_EDGE_CASE_CELLS = [
    None,
    "",
    "  ",
    " 7 ",
    "\t7",
    "7\n",
    "1e2",
    "+.5",
    "5.",
    "1,,0",
    ", 5",
    "NaN",
    "Infinity",
    "0x10",
    "1d",
    "٣",
]
_EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "2024/02/30",
    "2023/02/29",
    "2024/02/29",
    "2024/13/01",
    "2024/01/31\n",
    "0000/01/01",
]
_EDGE_CASE_LABEL_VALUES = [
    'say "hi"',
    "back\\slash",
    "a,b=c",
    "Ünï",
    "\U0001f600",
    "￮",
    " ",
    "$1",
    "{{ $labels.job }}",
    "lo",
]
_LOG_LINE_TEMPLATE = '2024-03-01T00:00:00Z caller=a level=Warn name=n index=-1 component="{}" file=f group=g msg="{}"'
_EDGE_CASE_MESSAGES = [
    None,
    "",
    _LOG_LINE_TEMPLATE.format("", ""),
    _LOG_LINE_TEMPLATE.format('a" file=x group=y msg="b', 'c" d="e'),
    "noise\n"
    + _LOG_LINE_TEMPLATE.format("x\ry", "one\u2028two")
    + " tail\n"
    + _LOG_LINE_TEMPLATE.format("second", "line"),
    _LOG_LINE_TEMPLATE.format("broken\nhere", "m"),
    " mynode=",
    "d mynode=a  mynode=b=c =x podName podIp= Namespace=n\tserviceAccountName=s",
]
_EDGE_CASE_PATHS = [
    "",
    "/var/log/a/b.log",
    "/var/log/.log",
    "/VAR/log/x.log",
    f"/var/log/containers/cart-{'A' * 64}.log",
]


def write_fuzzed_copy(source_dir: Path, target_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables = {name: load(source_dir, name).to_pylist() for name in SCHEMAS}

    def fuzz(
        table: str,
        column: str,
        values: list,
        fraction: float = 0.04,
        seed_column: str | None = None,
    ) -> None:
        for row in tables[table]:
            row_rng = (
                rng
                if seed_column is None
                else random.Random(f"{seed}{column}{row[seed_column]}")
            )
            if row_rng.random() < fraction:
                row[column] = row_rng.choice(values)

    for column in (
        "check_in",
        "break_time_check_out",
        "ot_check_out",
        "salary_per_hour",
        "salary_per_month",
        "bonus",
    ):
        fuzz("timesheet_rows", column, _EDGE_CASE_CELLS)
    for column in ("first_name", "middle_name", "last_name", "company_name"):
        fuzz("timesheet_rows", column, [None, "", " "], 0.1)
    fuzz("timesheet_rows", "date", _EDGE_CASE_DATES)
    fuzz("timesheet_rows", "company_id", [None])
    fuzz(
        "timesheet_rows",
        "uploaded_at",
        [row["uploaded_at"] for row in tables["timesheet_rows"]],
    )
    fuzz("log_lines", "message", _EDGE_CASE_MESSAGES, 0.1)
    fuzz("log_lines", "file_path", _EDGE_CASE_PATHS)
    fuzz(
        "log_inputs",
        "tags",
        [
            None,
            "[",
            '[null,"kubernetes-container"]',
            '["a/b c%","kubernetes-container"]',
        ],
        0.3,
    )
    fuzz(
        "pod_containers",
        "labels",
        [None, "{", "{}", '{"app":""}'],
        0.2,
        "resource_version",
    )
    bad_samples = [
        {"metric": "m", "reading": "+Inf", "labels": None, "ts": "soon"},
        {"metric": None},
        None,
    ]
    fuzz(
        "scrape_results",
        "samples",
        [None, "[]", "[", as_json(bad_samples)],
        0.1,
        "scrape_id",
    )
    prefix = "__meta_kubernetes_pod_"
    labels = {
        f"{prefix}name": "p",
        f"{prefix}label_": "x",
        f"{prefix}label_instance": None,
        "instance": "i",
        "job": "j",
    }
    fuzz(
        "scrape_results",
        "target_labels",
        ["{}", "x", as_json(labels)],
        0.1,
        "scrape_id",
    )
    for column, values in {
        "severity": [None, "info", "critical"],
        "namespace": [None, ""],
        "instance": [None],
    }.items():
        fuzz("alert_states", column, values)
    fuzz("alert_states", "alertname", ["InfoInhibitor", "watchdog"])
    tables["metric_samples"] = _fuzz_samples(tables["metric_samples"], rng)

    for name in (
        "metric_samples",
        "alert_states",
        "scrape_results",
        "pod_containers",
        "topic_messages",
    ):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 10)
    for name, rows in tables.items():
        rng.shuffle(rows)
        for batch in (rows[::2], rows[1::2]):
            append_to_tables(target_dir, **{name: batch})
    return str(target_dir)


def _fuzz_samples(rows: list[dict], rng: random.Random) -> list[dict]:
    """Randomly drop samples, rescale values, and clone some series with one label removed, added or changed."""
    rows_by_series = defaultdict(list)
    for row in rows:
        rows_by_series[row["cluster"], row["metric"], row["labels"]].append(row)

    fuzzed_rows = {}
    for (cluster, metric, labels_json), series_rows in rows_by_series.items():
        # Seed on the labels only, so all metrics of one object get the same label variant and still join.
        label_rng, labels = random.Random(labels_json), json.loads(labels_json)
        name = label_rng.choice(sorted(labels))
        other_labels = {key: value for key, value in labels.items() if key != name}
        variants = [
            other_labels,
            {**labels, name: label_rng.choice(_EDGE_CASE_LABEL_VALUES)},
            {**labels, "replica": "b"},
        ]
        for variant in [
            labels,
            *label_rng.sample(variants, label_rng.choice([0, 0, 1])),
        ]:
            scale = rng.choice([1] * 8 + [0, -1, 2])
            keep_fraction = rng.choice([1, 1, 1, 0.9, 0.3])
            variant_json = as_json(variant)
            for row in series_rows:
                if rng.random() < keep_fraction:
                    fuzzed_row = {
                        **row,
                        "labels": variant_json,
                        "value": row["value"] * scale + 0.0,
                    }
                    fuzzed_rows.setdefault(
                        (cluster, metric, variant_json, row["ts"]), fuzzed_row
                    )
    return list(fuzzed_rows.values())
