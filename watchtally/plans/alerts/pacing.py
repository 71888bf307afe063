"""Schedule checks for alert groups and determine which checks trigger a notification.

Each group has two pieces of state: its check schedule and its last notification. Only a gap longer than one interval
can reset the schedule, and only a new or returning alert can change the notification. Window functions select those
rows so that the sequential fold in Python processes nothing else. All other checks and repeat notifications are
derived arithmetically. Timestamps are in epoch microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    pmod,
    struct,
    transform,
    unix_micros,
    when,
)

from watchtally.functions.times import HOUR, MINUTE, floor_to, instants_between
from watchtally.operators.folds import with_running_state
from watchtally.operators.joins import union_by_name

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class Pacing:
    """Check and notification timing for an alert group, configured in seconds.

    A firing report opens a closed group. The group is checked after ``group_wait`` and then every
    ``group_interval``. An alert is active at a check if it was reported within the preceding interval, and
    the first check with no active alerts closes the group.
    """

    group_wait: int = 30
    group_interval: int = 5 * MINUTE
    repeat_interval: int = 12 * HOUR

    def __post_init__(self) -> None:
        if not 0 <= self.group_wait < self.group_interval:
            raise ValueError("group_wait must be shorter than group_interval")

    @property
    def interval(self) -> int:
        return self.group_interval * MICROS_PER_SECOND

    @property
    def period(self) -> int:
        """The repeat interval in microseconds, rounded up to a whole number of check intervals."""
        return max(1, -(-self.repeat_interval // self.group_interval)) * self.interval

    def opening_check(
        self, opening: int | None, first: int, previous: int | None
    ) -> int:
        """Return the first check since the group last opened, given a reporting gap from ``previous`` to ``first``."""
        if (
            opening is not None
            and first <= previous + (opening - previous) % self.interval + self.interval
        ):
            return opening
        return first + self.group_wait * MICROS_PER_SECOND

    def last_change(
        self, change: int | None, check: int, all_seen_since: int | None
    ) -> int:
        """Return the latest check, at or before ``check``, that triggered a non-repeat notification.

        ``all_seen_since`` is the earliest of the active alerts' previous checks, or None if any alert is new. An
        alert seen at or after the last notification was included in it; otherwise it would have triggered another.
        """
        if all_seen_since is None:
            return check
        last_notified_at = (
            change + (check - self.interval - change) // self.period * self.period
        )
        return check if all_seen_since < last_notified_at else change


def active_alerts(
    firing: DataFrame,
    pacing: Pacing,
    group: Sequence[str],
    alert_keys: Sequence[str],
    prior_state: DataFrame | None = None,
) -> DataFrame:
    """Return one row per alert and ``check`` at which it is active.

    ``seen`` is the alert's previous active check since the group opened.

    ``prior_state`` holds the alerts in each group's last notification, its time (``notified``) and the group's last
    active check (``checked``). These groups resume from that state, ignoring late reports missed by past checks.
    Alerts from ``prior_state`` are included in the result and flagged with ``is_resumed``.
    """
    interval = pacing.interval
    reported_at = unix_micros("ts")
    if prior_state is not None:
        watermarks = prior_state.select(*group, "notified", "checked").distinct()
        cutoff = greatest("notified", col("checked") - interval)
        firing = firing.join(watermarks, list(group), "left").where(
            cutoff.isNull() | (reported_at > cutoff)
        )

    # A slot is one interval long, so a group cannot close between its first and last report in the slot.
    time_bounds = [F.min("first").alias("first"), F.max("last").alias("last")]
    slotted = firing.withColumns(
        {
            "slot": floor_to(reported_at, interval),
            "first": reported_at,
            "last": reported_at,
        }
    )
    alerts = slotted.groupBy("slot", *group, *alert_keys).agg(*time_bounds)
    report_ranges = [alerts.groupBy("slot", *group).agg(*time_bounds)]
    if prior_state is not None:
        opened_at = (col("notified") - pacing.group_wait * MICROS_PER_SECOND).alias(
            "first"
        )
        report_ranges.append(
            watermarks.select(*group, opened_at, col("checked").alias("last"))
        )

    # An alert's reports within one slot map to at most two checks.
    check_times = [
        col(bound) + pmod(col("opening") - col(bound), interval)
        for bound in ("first", "last")
    ]
    scheduled = alerts.join(
        _first_group_checks(union_by_name(report_ranges), pacing, group),
        ["slot", *group],
        "left",
    )
    check_dfs = [
        scheduled.select(
            *group,
            *alert_keys,
            "opening",
            explode(array_distinct(array(*check_times))).alias("check"),
        )
    ]
    if prior_state is not None:
        check_dfs.append(
            prior_state.select(*group, *alert_keys, col("notified").alias("check"))
        )
    previous_check = col("seen")
    opening = col("opening")
    return (
        union_by_name(check_dfs)
        .withColumn(
            "seen",
            lag("check").over(Window.partitionBy(*group, *alert_keys).orderBy("check")),
        )
        .where(~previous_check.eqNullSafe(col("check")))
        .withColumns(
            {
                "seen": when(previous_check >= opening, previous_check),
                "is_resumed": opening.isNull(),
            }
        )
        .drop("opening")
    )


def notification_checks(
    active: DataFrame, pacing: Pacing, group: Sequence[str]
) -> DataFrame:
    """Return each notifying ``check`` with its ``reason``, plus each group's last active check with a null reason."""
    check = col("check")
    group_window = Window.partitionBy(*group).orderBy("check")
    all_seen_since = when(count("seen") == count("*"), F.min("seen"))
    checks = active.groupBy("check", *group).agg(all_seen_since.alias("all_seen_since"))
    annotated_checks = checks.withColumns(
        {
            "previous": lag(check).over(group_window),
            "final": F.max(check).over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    events = annotated_checks.where(
        ~col("all_seen_since").eqNullSafe(check - pacing.interval)
    )
    event_ranges = events.withColumn(
        "until", coalesce(lead("previous").over(group_window), "final")
    )
    event_states = with_running_state(
        event_ranges, pacing.last_change, "bigint", group, ["check", "all_seen_since"]
    )

    def build_notification(due_at: Column) -> Column:
        is_already_open = col("previous") == check - pacing.interval
        reason = (
            when(due_at > col("state"), "repeat")
            .when(is_already_open, "changed")
            .otherwise("opened")
        )
        return struct(due_at.alias("check"), reason.alias("reason"))

    first_due_at = check + pmod(col("state") - check, pacing.period)
    notifications = transform(
        coalesce(instants_between(first_due_at, col("until"), pacing.period), array()),
        build_notification,
    )
    final_check = struct(col("final").alias("check"), lit(None).alias("reason"))
    watermark = when(col("until") == col("final"), final_check)
    return event_states.select(
        *group, inline(concat(notifications, array(watermark)))
    ).where(check.isNotNull())


def _first_group_checks(
    report_ranges: DataFrame, pacing: Pacing, group: Sequence[str]
) -> DataFrame:
    """For each ``slot`` with reports, return the first check since its group last opened."""
    running_window = (
        Window.partitionBy(*group)
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_session_start = ~(col("first") - col("previous") <= pacing.interval).eqNullSafe(
        True
    )
    sessions = (
        report_ranges.withColumn(
            "previous",
            F.max("last").over(
                running_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn("burst", count_if(is_session_start).over(running_window))
        .groupBy(*group, "burst")
        .agg(
            *(F.min(name).alias(name) for name in ("first", "previous", "slot")),
            F.max("slot").alias("last_slot"),
        )
    )
    session_states = with_running_state(
        sessions, pacing.opening_check, "bigint", group, ["first", "previous"]
    )
    slots = explode(instants_between(col("slot"), col("last_slot"), pacing.interval))
    return session_states.select(
        *group, slots.alias("slot"), col("state").alias("opening")
    )
