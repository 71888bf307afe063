"""Batch firing alerts into notifications and persist the notification history."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from watchtally.functions.numbers import format_readable
from watchtally.functions.times import floor_to
from watchtally.plans.alerts.pacing import Pacing, active_alerts, notification_checks
from watchtally.plans.alerts.routing import is_firing, read_reports, routed_alerts
from watchtally.plans.rules.thresholds import alert_threshold_run
from watchtally.sinks.folders import resolve_output_dir
from watchtally.sinks.tables import Table
from watchtally.sources.alert_states import threshold_alerts
from watchtally.sources.tables import TableSource

DEFAULT_PACING = Pacing()

_GROUP_KEYS = ("cluster", "namespace")
_ALERT_KEYS = ("alertname", "severity", "instance")


@dataclass(frozen=True)
class Notifier:
    """Generates notifications for alert groups incrementally, resuming from the previous run.

    ``group`` and ``alert`` are the report columns that identify a group and an alert. ``details`` are additional
    columns taken from each alert's latest report.

    The state table ``<log>_alerts`` stores the alerts in every notification and each group's last active check.
    Each run appends to it atomically before updating the ``log`` table, so an interrupted run cannot cause
    duplicate notifications.
    """

    log: str
    pacing: Pacing
    group: Sequence[str]
    alert: Sequence[str]
    details: Sequence[str] = ()

    def notify(
        self, firing: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Record new notifications. Return the log, with ``aggregates`` per notification, and the notified alerts."""
        alert_schema = firing.select(
            *self.group, *self.alert, *self.details
        ).schema.toNullable()
        state_schema = StructType(
            [*alert_schema, *StructType.fromDDL("check bigint, reason string")]
        )
        state_table = Table(firing.sparkSession, f"{self.log}_alerts", state_schema)
        prior_state = (
            self._last_notified(state_table.read()) if state_table.loads() else None
        )

        active = active_alerts(firing, self.pacing, self.group, self.alert, prior_state)
        checks = notification_checks(active, self.pacing, self.group).withColumn(
            "speaks", col("reason").isNotNull()
        )
        new_state = active.withColumn("speaks", lit(True)).join(
            checks, [*self.group, "check", "speaks"], "right"
        )
        new_state = new_state.where(~col("is_resumed").eqNullSafe(True))
        state_table.append(
            self._with_details(new_state, firing) if self.details else new_state
        )

        sent = (
            state_table.read()
            .where(col("reason").isNotNull())
            .withColumn("notified_at", timestamp_micros("check"))
        )
        entries = sent.groupBy(*self.group, "notified_at", "reason").agg(
            count("*").alias("n_alerts"), *aggregates
        )
        log_table = Table(firing.sparkSession, self.log, entries.schema)
        log_table.append_missing(entries, [*self.group, "notified_at"])
        return log_table.read(), sent

    def _last_notified(self, state: DataFrame) -> DataFrame:
        notified_at = when(col("reason").isNotNull(), col("check"))
        watermarks = state.groupBy(*self.group).agg(
            F.max(notified_at).alias("notified"), F.max("check").alias("checked")
        )
        return state.withColumn("notified", notified_at).join(
            watermarks, [*self.group, "notified"]
        )

    def _with_details(self, state: DataFrame, firing: DataFrame) -> DataFrame:
        """Add ``details`` from each active alert's latest report, which is in the check's slot or the previous one."""
        interval = self.pacing.interval
        reported_at = unix_micros("ts")
        key_cols = [*self.group, *self.alert]
        reports = firing.select(
            *key_cols,
            "ts",
            floor_to(reported_at, interval).alias("slot"),
            *self.details,
        )
        slot = floor_to(col("check"), interval)
        candidate_slots = state.withColumn(
            "slot", explode(array(slot - interval, slot))
        )
        latest = F.max(
            when(reported_at <= col("check"), struct("ts", *self.details))
        ).alias("latest")
        enriched = (
            candidate_slots.join(reports, [*key_cols, "slot"], "left")
            .groupBy(*key_cols, "check", "reason")
            .agg(latest)
        )
        return enriched.select("*", "latest.*")


def alert_group_notify(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    pacing: Pacing = DEFAULT_PACING,
) -> DataFrame:
    """Batch firing alerts into notifications per namespace and append new ones to ``notification_log``."""
    notifier = Notifier(
        f"{resolve_output_dir(spark, out_dir)}/notification_log",
        pacing,
        _GROUP_KEYS,
        _ALERT_KEYS,
    )
    log, _ = notifier.notify(
        read_reports(spark, data).where(is_firing()), _collect_alert_names()
    )
    return log


def alert_dispatch(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    pacing: Pacing = DEFAULT_PACING,
) -> DataFrame:
    """Apply muting and routing to firing alerts, then batch them into notifications per route and namespace.

    ``data`` may also be the ``out_dir`` of the rule jobs. New notifications are appended to ``dispatch_log``.
    """
    notifier = Notifier(
        f"{resolve_output_dir(spark, out_dir)}/dispatch_log",
        pacing,
        (*_GROUP_KEYS, "route"),
        _ALERT_KEYS,
    )
    log, _ = notifier.notify(
        _unmuted_alerts(read_reports(spark, data)), _collect_alert_names()
    )
    return log


def alert_rule_notifications(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    pacing: Pacing = DEFAULT_PACING,
) -> DataFrame:
    """Evaluate threshold rules on samples, apply muting and routing, and notify with each alert's text and value.

    Alert states are written to the ``alerts`` table, which the router reads. ``rule_notification_log`` gets one entry
    per notification with its alerts' messages. Returns one row per notification and alert.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    alert_threshold_run(spark, data, out_dir)
    reports = (
        threshold_alerts(spark, out_dir)
        .read()
        .withColumnRenamed("eval_ts", "ts")
        .fillna("", ["severity"])
    )
    group_keys = ("cluster", "route", "namespace")
    alert_keys = ("rule_id", "label_text")
    detail_cols = ("alertname", "severity", "value", "active_at", "summary")
    message = concat(
        coalesce("summary", "alertname"),
        lit(" (value: "),
        format_readable(col("value")),
        lit(")"),
    )
    notifier = Notifier(
        f"{out_dir}/rule_notification_log", pacing, group_keys, alert_keys, detail_cols
    )
    _, sent = notifier.notify(
        _unmuted_alerts(reports), sort_array(collect_list(message)).alias("messages")
    )
    return sent.select(
        *group_keys,
        "notified_at",
        "reason",
        *alert_keys,
        *detail_cols,
        message.alias("message"),
    )


def _unmuted_alerts(reports: DataFrame) -> DataFrame:
    return routed_alerts(reports).where(col("muted_by").isNull())


def _collect_alert_names() -> Column:
    return sort_array(collect_set("alertname")).alias("alertnames")
