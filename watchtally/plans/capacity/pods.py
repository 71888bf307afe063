"""Pod resource usage, resource requests, node placement and workload ownership.

Both sides of every join grow with the fleet, so no broadcast hints are used. Each side is first
aggregated to one row per pod or container and instant, which avoids join key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lower, struct, when

from watchtally.functions.labels import (
    label,
    label_columns,
    create_label_map,
    with_label_map,
)
from watchtally.functions.selectors import PRESENT, Selector, one_of, select
from watchtally.functions.times import STEP
from watchtally.operators.instants import INSTANT_KEYS, instant_rates, instant_values
from watchtally.sinks.folders import resolve_output_dir
from watchtally.sinks.samples import RecordedSeries, to_samples
from watchtally.sources.samples import read_samples
from watchtally.sources.tables import TableSource

# Exclude series without an image: they are pod-level totals and would double-count every container.
CONTAINER_CPU = select("container_cpu_usage_seconds_total", image=PRESENT)
CONTAINER_MEMORY = select("container_memory_working_set_bytes", image=PRESENT)
REQUESTS = select("kube_pod_container_resource_requests")
LIMITS = select("kube_pod_container_resource_limits")
ACTIVE_PHASE = select("kube_pod_status_phase", phase=one_of("Pending", "Running"))

RESOURCES = ("cpu", "memory")
# Workload kinds that own their pods directly. Deployments own theirs through ReplicaSets.
DIRECT_OWNERS = ("DaemonSet", "StatefulSet", "Job")
OWNER_RECORD = "namespace_workload_pod:kube_pod_owner:relabel"
POD_KEYS = (*INSTANT_KEYS, "namespace", "pod")
_OWNER_LABELS = ("namespace", "pod", "workload", "workload_type")


def pod_memory(samples: DataFrame) -> DataFrame:
    """Return total ``memory_bytes`` per pod and instant."""
    values = instant_values(samples, CONTAINER_MEMORY)
    return values.groupBy(*INSTANT_KEYS, *label_columns("namespace", "pod")).agg(
        F.sum("value").alias("memory_bytes")
    )


def active_pod_totals(samples: DataFrame, **selectors: Selector) -> DataFrame:
    """Sum container values per pending or running pod and instant, with one column per named selector.

    Containers reported by multiple exporters are deduplicated by taking the maximum value.
    """
    values = instant_values(samples, ACTIVE_PHASE, *selectors.values())
    return (
        values.groupBy(*INSTANT_KEYS, *label_columns("namespace", "pod", "container"))
        .agg(
            bool_or(ACTIVE_PHASE.value() == 1).alias("active"),
            *(
                F.max(selector.value()).alias(name)
                for name, selector in selectors.items()
            ),
        )
        .groupBy(*POD_KEYS)
        .agg(
            bool_or("active").alias("active"),
            *(F.sum(name).alias(name) for name in selectors),
        )
        .where("active")
        .drop("active")
    )


def pod_requests(samples: DataFrame) -> DataFrame:
    """Return the ``requested`` amount per active pod, instant and ``resource``."""
    totals = active_pod_totals(
        samples,
        **{resource: REQUESTS.where(resource=resource) for resource in RESOURCES},
    )
    return totals.unpivot(
        list(POD_KEYS), list(RESOURCES), "resource", "requested"
    ).where(col("requested").isNotNull())


def workload_owners(samples: DataFrame, step: int = STEP) -> DataFrame:
    """Return each pod's distinct ``workload`` and ``workload_type`` per instant.

    ReplicaSets are resolved to their owning Deployment.
    """
    owner_kind = label("owner_kind")
    owner_selector = select(
        "kube_pod_owner", owner_kind=one_of("ReplicaSet", *DIRECT_OWNERS)
    )
    pod_owners = instant_values(samples, owner_selector, step=step).select(
        *INSTANT_KEYS,
        *label_columns("namespace", "pod", "owner_name"),
        when(owner_kind == "ReplicaSet", "deployment")
        .otherwise(lower(owner_kind))
        .alias("workload_type"),
    )
    deployments = (
        instant_values(samples, select("kube_replicaset_owner"), step=step)
        .groupBy(
            *INSTANT_KEYS,
            *label_columns("namespace"),
            label("replicaset").alias("owner_name"),
        )
        .agg(_label_of_max_value("owner_name").alias("deployment"))
    )
    workload = when(col("workload_type") == "deployment", col("deployment")).otherwise(
        col("owner_name")
    )
    return (
        pod_owners.join(deployments, [*INSTANT_KEYS, "namespace", "owner_name"], "left")
        .withColumn("workload", workload)
        .where(col("workload").isNotNull())
        .select(*INSTANT_KEYS, *_OWNER_LABELS)
        .distinct()
    )


def active_requests(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sum the CPU and memory requests of pending and running pods per namespace."""
    return (
        pod_requests(read_samples(spark, data))
        .groupBy(*INSTANT_KEYS, "namespace", "resource")
        .agg(F.sum("requested").alias("requested"), count("*").alias("n_pods"))
    )


def container_cpu_by_node(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return CPU usage in cores per container, attributed to a single node even while its pod is rescheduled."""
    samples = read_samples(spark, data)
    cpu_usage = (
        instant_rates(samples, CONTAINER_CPU.where(job="kubelet"))
        .groupBy(*INSTANT_KEYS, *label_columns("namespace", "pod", "container"))
        .agg(F.sum("value").alias("cores"))
    )
    pod_nodes = (
        instant_values(samples, select("kube_pod_info", node=PRESENT))
        .groupBy(*INSTANT_KEYS, *label_columns("namespace", "pod"))
        .agg(_label_of_max_value("node").alias("node"))
    )
    return cpu_usage.join(pod_nodes, list(POD_KEYS)).select(
        *POD_KEYS, "container", "node", "cores"
    )


def pod_workload_owner(
    spark: SparkSession, data: TableSource, out_dir: str | None = None
) -> DataFrame:
    """Map each pod to its Deployment, DaemonSet, StatefulSet or Job, and record the mapping as a single metric."""
    samples = read_samples(spark, data)
    labels = create_label_map(**{name: col(name) for name in _OWNER_LABELS})
    store = RecordedSeries(spark, f"{resolve_output_dir(spark, out_dir)}/recorded")
    store.record(
        to_samples(workload_owners(samples), OWNER_RECORD, labels, 1.0),
        [OWNER_RECORD],
        samples,
    )
    recorded = with_label_map(store.scan(OWNER_RECORD))
    return recorded.select(
        col("ts").alias("eval_ts"), "cluster", *label_columns(*_OWNER_LABELS)
    )


def workload_cpu_usage(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return CPU usage in cores per workload, using pod ownership as of each instant."""
    samples = read_samples(spark, data)
    return (
        instant_rates(samples, CONTAINER_CPU)
        .groupBy(*INSTANT_KEYS, *label_columns("namespace", "pod"))
        .agg(F.sum("value").alias("cores"))
        .join(workload_owners(samples), list(POD_KEYS))
        .groupBy(*INSTANT_KEYS, "namespace", "workload", "workload_type")
        .agg(F.sum("cores").alias("cores"), count("*").alias("n_pods"))
    )


def _label_of_max_value(label_name: str) -> Column:
    """Aggregate to the given label of the info series with the largest value, breaking ties by smallest label."""
    return F.min(struct(-col("value"), label(label_name).alias("text")))["text"]
