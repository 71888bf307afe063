"""Tests for alert notifications against a step-by-step reference simulation of the router."""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import defaultdict

import pytest

from tests.build import timestamp_at, append_to_tables, load, micros
from tests.compare import assert_same_rows, collect_rows, run_sql, read_output_rows
from tests.plain import MICROS_PER_SECOND
from watchtally.plans.alerts import pacing as pacing_module
from watchtally.plans.alerts.notifications import (
    alert_dispatch,
    alert_group_notify,
    alert_rule_notifications,
)
from watchtally.plans.alerts.pacing import Pacing
from watchtally.plans.alerts.sql import ALERT_INHIBIT_ROUTE_SQL
from watchtally.plans.rules.sql import ALERT_THRESHOLD_RUN_SQL


def simulate_notifications(
    reports: list[tuple[tuple, int, tuple]], pacing: Pacing
) -> list[tuple]:
    """Return the expected notifications for firing reports given as (group, timestamp, alert) tuples."""
    groups = defaultdict(list)
    notifications = []
    interval = pacing.group_interval * MICROS_PER_SECOND
    for group, time, alert in reports:
        groups[group].append((time, alert))
    for group, group_reports in groups.items():
        times, alerts = zip(*sorted(group_reports))
        index = 0
        while index < len(times):
            flush_at = times[index] + pacing.group_wait * MICROS_PER_SECOND
            notified_at = None
            notified = set()
            while active := set(
                alerts[
                    bisect_right(times, flush_at - interval) : bisect_right(
                        times, flush_at
                    )
                ]
            ):
                if notified_at is None:
                    reason = "opened"
                elif active - notified:
                    reason = "changed"
                else:
                    reason = (
                        "repeat"
                        if flush_at - notified_at
                        >= pacing.repeat_interval * MICROS_PER_SECOND
                        else None
                    )
                if reason:
                    notified_at, notified = flush_at, active
                    notifications.append(
                        (
                            *group,
                            flush_at,
                            reason,
                            len(active),
                            sorted({alert[0] for alert in active}),
                        )
                    )
                flush_at += interval
            index = bisect_right(times, flush_at)
    return notifications


def firing(rows: list[dict]) -> list[tuple]:
    def get_label_values(row: dict, *names: str) -> tuple:
        return tuple(row[name] or "" for name in names)

    return [
        (
            get_label_values(row, "cluster", "namespace"),
            micros(row["ts"]),
            get_label_values(row, "alertname", "severity", "instance"),
        )
        for row in rows
        if row["alertstate"] == "firing"
    ]


def flapping_alert_reports(seed: int) -> list[dict]:
    """Generate flapping alerts with gaps that end just before, exactly at and just after a group flush."""
    rng, rows = random.Random(seed), []
    for cluster in "abcdef":
        seconds = rng.choice([0, 17.25])
        for _ in range(250):
            seconds += rng.choice(
                [30, 30, 60, 240, 270, 299.5, 300, 300.5, 330, 570, 600, 630]
            )
            for _ in range(rng.randrange(1, 5)):
                choices = {
                    "alertname": ["A", "A", "A", "b"],
                    "namespace": [None, "", "", "shop"],
                    "instance": [None, "", "", "", "i"],
                    "alertstate": ["firing"] * 6 + ["pending"],
                }
                random_fields = {
                    column: rng.choice(values) for column, values in choices.items()
                }
                rows.append(
                    {
                        "cluster": cluster,
                        "ts": timestamp_at(seconds),
                        "severity": None,
                        **random_fields,
                    }
                )
    return rows


def test_group_notifications_match_reference(spark, data_dir):
    expected = simulate_notifications(
        firing(load(data_dir, "alert_states").to_pylist()), Pacing()
    )
    assert_same_rows(alert_group_notify(spark, data_dir), expected)


@pytest.mark.parametrize("pacing", [Pacing(repeat_interval=900), Pacing(0, 270, 1000)])
def test_flapping_alert_notifications_match_reference(
    spark, tmp_path, configure, pacing
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = flapping_alert_reports(seed=9)
    expected = simulate_notifications(firing(rows), pacing)
    assert {row[3] for row in expected} == {"opened", "changed", "repeat"}
    assert_same_rows(
        alert_group_notify(
            spark, append_to_tables(tmp_path, alert_states=rows), pacing=pacing
        ),
        expected,
    )


def make_report(seconds: int, alert_name: str = "A") -> dict:
    return {
        "cluster": "c",
        "ts": timestamp_at(seconds),
        "alertname": alert_name,
        "alertstate": "firing",
    }


def test_restart_does_not_duplicate_notifications(spark, tmp_path, out_dir):
    alert_group_notify(
        spark, append_to_tables(tmp_path, alert_states=[make_report(0, "A")]), out_dir
    )
    alert_group_notify(
        spark,
        append_to_tables(
            tmp_path, alert_states=[make_report(0, "A"), make_report(200, "B")]
        ),
        out_dir,
    )
    log_rows = read_output_rows(
        spark, out_dir, "notification_log", "load", "notified_at", "reason"
    )
    assert_same_rows(log_rows, [(1, micros(30), "opened"), (2, micros(330), "changed")])


@pytest.mark.parametrize("job", [alert_group_notify, alert_dispatch])
def test_late_arriving_report_does_not_reopen_group(spark, tmp_path, out_dir, job):
    job(
        spark,
        append_to_tables(tmp_path, alert_states=[make_report(60), make_report(120)]),
        out_dir,
    )
    log_df = job(
        spark, append_to_tables(tmp_path, alert_states=[make_report(0)]), out_dir
    )
    assert collect_rows(log_df.select("notified_at", "reason")) == [
        (micros(90), "opened")
    ]


def test_incremental_runs_match_full_run(spark, tmp_path, out_dir):
    pacing = Pacing(repeat_interval=900)
    rows = [
        make_report(seconds)
        for seconds in (*range(0, 4000, 60), *range(6000, 7000, 60))
    ]
    rows += [make_report(seconds, "B") for seconds in (700, 1300, 2900, 3400)]
    for start, end in ((0, 1000), (1000, 2800), (2800, 5000), (5000, 7000)):
        batch = [
            row for row in rows if timestamp_at(start) <= row["ts"] < timestamp_at(end)
        ]
        log_df = alert_group_notify(
            spark,
            append_to_tables(tmp_path / str(start), alert_states=batch),
            out_dir,
            pacing,
        )
    null_labels = dict.fromkeys(("namespace", "severity", "instance"))
    assert_same_rows(
        log_df,
        simulate_notifications(firing([row | null_labels for row in rows]), pacing),
    )


def test_only_candidate_state_changes_are_sent_to_python(spark, tmp_path, monkeypatch):
    original_with_running_state = pacing_module.with_running_state
    row_counts = []

    def capture_row_count(df, *args):
        row_counts.append(df.count())
        return original_with_running_state(df, *args)

    monkeypatch.setattr(pacing_module, "with_running_state", capture_row_count)
    rows = [
        *(make_report(seconds) for seconds in range(0, 2 * 86400, 240)),
        make_report(5000, "B"),
    ]
    reasons_df = alert_group_notify(
        spark, append_to_tables(tmp_path, alert_states=rows)
    ).select("reason")
    assert_same_rows(
        reasons_df, zip(["opened", "changed", "repeat", "repeat", "repeat"])
    )
    assert row_counts == [1, 2]


def test_rule_notifications_list_each_alert_with_its_latest_report(
    spark, data_dir, tmp_path, out_dir
):
    states = run_sql(
        f"FROM ({ALERT_THRESHOLD_RUN_SQL}) WHERE alertstate = 'firing'", data_dir
    )
    states = [dict(zip(states.column_names, row)) for row in collect_rows(states)]
    for state in states:
        namespace = re.search("(?:^|,)namespace=([^,]*)|$", state["label_text"])[1]
        state |= {
            "ts": state["eval_ts"],
            "namespace": namespace or "",
            "severity": state["severity"] or "",
        }
    routed = collect_rows(
        run_sql(
            ALERT_INHIBIT_ROUTE_SQL, append_to_tables(tmp_path, alert_states=states)
        )
    )
    routes = {row[:5]: row[-1] for row in routed if row[-2] is None}
    groups = defaultdict(list)
    for state in sorted(states, key=lambda state: state["ts"]):
        if route := routes.get(
            tuple(
                state[name]
                for name in ("cluster", "ts", "alertname", "severity", "namespace")
            )
        ):
            groups[state["cluster"], route, state["namespace"]].append(
                ((state["rule_id"], state["label_text"]), state)
            )

    notifications = simulate_notifications(
        [
            (group, report["ts"], key)
            for group in groups
            for key, report in groups[group]
        ],
        Pacing(),
    )
    detail_columns = ("alertname", "severity", "value", "active_at", "summary")
    expected = []
    for *group, time, reason, _, _ in notifications:
        latest = {
            key: report
            for key, report in groups[tuple(group)]
            if time - 300 * MICROS_PER_SECOND < report["ts"] <= time
        }
        expected += [
            (*group, time, reason, *key, *map(report.get, detail_columns))
            for key, report in latest.items()
        ]
    result_df = alert_rule_notifications(spark, data_dir, out_dir)
    assert_same_rows(result_df.drop("message"), expected)
    for row in result_df.collect():
        text, value = re.fullmatch(r"(?s)(.*) \(value: (.*)\)", row.message).groups()
        assert text == (row.alertname if row.summary is None else row.summary)
        assert float(value) == pytest.approx(row.value, rel=1e-5)

    assert_same_rows(
        alert_rule_notifications(spark, data_dir, out_dir).drop("message"), expected
    )
    log_rows = read_output_rows(spark, out_dir, "rule_notification_log", "messages")
    assert (
        len(log_rows) == len(notifications)
        and sum(len(messages) for (messages,) in log_rows) == len(expected) > 0
    )


def test_dispatch_batches_unmuted_alerts_by_route(spark, rough_dir):
    routed = collect_rows(run_sql(ALERT_INHIBIT_ROUTE_SQL, rough_dir))
    unmuted = [
        ((cluster, namespace, route), time, (name, severity, instance))
        for cluster, time, name, severity, namespace, instance, muted_by, route in routed
        if muted_by is None
    ]
    assert 0 < len(unmuted) < len(routed)
    assert_same_rows(
        alert_dispatch(spark, rough_dir), simulate_notifications(unmuted, Pacing())
    )


def test_rejects_group_wait_equal_to_group_interval():
    with pytest.raises(ValueError, match="group_wait"):
        Pacing(group_wait=300)
