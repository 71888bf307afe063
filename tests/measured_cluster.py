"""A small synthetic cluster, with hand-computed recording rule and panel values expected after 900 seconds."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from tests.scenes import Series, counter, gauge

DURATION_SECONDS = 900
# Expected values for a counter growing by 1 per second: the 5m rate, the 3m rate, the increase since the start, and
# the mean of the increases at 180, 360, ... 900 seconds, scaled to 30 days (720 hours).
RATE = 270 / 300
RATE_3M = 150 / 180
SO_FAR = 870
MONTH = 510 * 720

_POD_LABELS = {"namespace": "n", "pod": "p"}
_STATE = {"job": "kube-state-metrics"}
_NODE = {"job": "node-exporter", "instance": "i", **_POD_LABELS}
_CONTAINER_LABELS = {"job": "kubelet", "container": "c", "image": "x", **_POD_LABELS}
_MEMORY_USAGE = {"working_set_bytes": 40, "rss": 30, "cache": 20, "swap": 10}
_RESOURCE_SPECS = {
    ("cpu", "requests"): 4,
    ("cpu", "limits"): 8,
    ("memory", "requests"): 80,
    ("memory", "limits"): 160,
}
_SCHEDULER_PHASES = ("e2e_scheduling", "scheduling_algorithm", "binding")
_NETWORK_RATES = {"receive": 100, "transmit": 200}


def build_scenario() -> Iterator[Series]:
    pod_gauge = partial(gauge, **_STATE, **_POD_LABELS)
    yield from pod_gauge("kube_pod_info", 1, node="a") + pod_gauge(
        "kube_pod_status_phase", 1, phase="Running"
    )
    yield from pod_gauge("kube_pod_owner", 1, owner_kind="ReplicaSet", owner_name="r")
    yield from gauge(
        "kube_replicaset_owner",
        1,
        namespace="n",
        replicaset="r",
        owner_name="w",
        **_STATE,
    )
    for kind in ("DaemonSet", "StatefulSet", "Job"):
        yield from pod_gauge(
            "kube_pod_owner", 1, pod=kind, owner_kind=kind, owner_name=kind
        )
    for (resource, kind), value in _RESOURCE_SPECS.items():
        yield from pod_gauge(
            f"kube_pod_container_resource_{kind}",
            value,
            container="c",
            node="a",
            resource=resource,
        )
    yield from pod_gauge(
        "kube_pod_container_resource_requests", 1, pod="ended", resource="cpu"
    )
    yield from gauge("kube_node_status_allocatable", 16, resource="cpu", **_STATE)
    yield from counter("container_cpu_usage_seconds_total", 2, **_CONTAINER_LABELS)
    for kind, value in _MEMORY_USAGE.items():
        yield from gauge(f"container_memory_{kind}", value, **_CONTAINER_LABELS)
    yield from gauge(
        "container_network_receive_bytes_total",
        lambda seconds: seconds**2,
        **_CONTAINER_LABELS,
    )
    for device, rate in (("sda", 10), ("loop0", 5)):
        for operation in ("reads", "writes"):
            yield from counter(
                f"container_fs_{operation}_total",
                rate,
                device=device,
                **_CONTAINER_LABELS,
            )

    for cpu in "01":
        for mode, rate in {"idle": 0.5, "iowait": 0.1, "user": 0.4}.items():
            yield from counter(
                "node_cpu_seconds_total", rate, cpu=cpu, mode=mode, **_NODE
            )
    for kind, value in {
        "MemTotal": 100,
        "MemFree": 10,
        "Buffers": 5,
        "Cached": 7,
        "Slab": 3,
    }.items():
        yield from gauge(f"node_memory_{kind}_bytes", value, **_NODE)
    yield from gauge("node_load1", 3, **_NODE) + counter(
        "node_vmstat_pgmajfault", 20, **_NODE
    )
    for kind, rate in {"time": 0.5, "time_weighted": 2}.items():
        yield from counter(
            f"node_disk_io_{kind}_seconds_total", rate, device="sda", **_NODE
        )
    for direction, rate in _NETWORK_RATES.items():
        for device in ("eth0", "lo"):
            yield from counter(
                f"node_network_{direction}_bytes_total", rate, device=device, **_NODE
            )
            yield from counter(
                f"node_network_{direction}_drop_total",
                rate / 100,
                device=device,
                **_NODE,
            )
    yield from counter("node_netstat_Tcp_OutSegs", 8400)
    yield from gauge("node_netstat_Tcp_RetransSegs", lambda seconds: seconds**2)

    for verb, error_rate in (("GET", 1), ("PUT", 3)):
        api_counter = partial(
            counter, job="apiserver", verb=verb, scope="resource", resource="pods"
        )
        for code, rate in (("500", error_rate), ("200", 10 - error_rate)):
            yield from api_counter("apiserver_request_total", rate, code=code)
        yield from api_counter("apiserver_request_slo_duration_seconds_count", 10)
        for bound, rate in (("1", 9), ("5", 10), ("+Inf", 10)):
            yield from api_counter(
                "apiserver_request_slo_duration_seconds_bucket", rate, le=bound
            )
    for bound in ("2", "+Inf"):
        yield from counter(
            "kubelet_pleg_relist_duration_seconds_bucket", 1, job="kubelet", le=bound
        )
        for phase in _SCHEDULER_PHASES:
            yield from counter(
                f"scheduler_{phase}_duration_seconds_bucket",
                1,
                job="kube-scheduler",
                le=bound,
            )
    yield from gauge("kubelet_node_name", 1, job="kubelet", node="a")
    for instance, is_up in zip("abc", (1, 1, 0)):
        yield from gauge("up", is_up, job="kube-proxy", instance=instance)

    for suffix, rate in (("sum", 6), ("count", 4)):
        yield from counter(f"alertmanager_notification_latency_seconds_{suffix}", rate)
    yield from counter("coredns_dns_requests_total", 50, job="coredns")
    for job in ("proxy", "other"):
        yield from counter("pulsar_proxy_binary_ops", 8, job=job)
    yield from gauge("pulsar_ml_cache_hits_rate", 3) + gauge(
        "pulsar_ml_cache_misses_rate", 1
    )
    yield from counter("bookie_read_cache_hits_count", 50) + counter(
        "bookie_read_cache_misses_count", 2
    )
    for stat, value in (("capacity", 200), ("available", 50)):
        yield from gauge(f"kubelet_volume_stats_{stat}_bytes", value, job="kubelet")


def expected_record_values() -> dict[str, list[float]]:
    """Return each recording rule's values, unordered. 10% of requests are slow; 10% of reads and 30% of writes fail."""
    rates_by_code = [1, 9, 3, 7]
    quantiles = [1.98, 1.8, 1]
    expected = {
        "node_namespace_pod_container:container_cpu_usage_seconds_total:sum_irate": [2],
        "node_namespace_pod:kube_pod_info:": [1],
        "namespace_workload_pod:kube_pod_owner:relabel": [1] * 4,
        "instance:node_num_cpu:sum": [2],
        "node:node_num_cpu:sum": [2],
        "instance:node_cpu:rate:sum": [0.8 * RATE_3M],
        "instance:node_cpu:ratio": [0.4 * RATE],
        "instance:node_cpu_utilisation:rate5m": [1 - 0.6 * RATE],
        "instance:node_load1_per_cpu:ratio": [1.5],
        "node:node_cpu_utilization:ratio_rate5m": [0.4 * RATE],
        "cluster:node_cpu:ratio_rate5m": [0.4 * RATE],
        "cluster:node_cpu:sum_rate5m": [0.8 * RATE],
        "cluster:node_cpu:ratio": [0.4 * RATE],
        "instance:node_memory_utilisation:ratio": [0.75],
        ":node_memory_MemAvailable_bytes:sum": [25],
        "instance:node_vmstat_pgmajfault:rate5m": [20 * RATE],
        "instance_device:node_disk_io_time_seconds:rate5m": [0.5 * RATE],
        "instance_device:node_disk_io_time_weighted_seconds:rate5m": [2 * RATE],
        "count:up1": [2],
        "count:up0": [1],
        "node_quantile:kubelet_pleg_relist_duration_seconds:histogram_quantile": quantiles,
        "code_resource:apiserver_request_total:rate5m": [
            rate * RATE for rate in rates_by_code
        ],
        "code:apiserver_request_total:increase30d": [
            rate * MONTH for rate in rates_by_code
        ],
        "cluster_quantile:apiserver_request_slo_duration_seconds:histogram_quantile": [
            4.6,
            4.6,
        ],
        "apiserver_request:availability30d": [0.8, 0.6, 0.7],
    }
    for kind, value in _MEMORY_USAGE.items():
        expected[f"node_namespace_pod_container:container_memory_{kind}"] = [value]
    for (resource, kind), value in _RESOURCE_SPECS.items():
        expected[
            f"cluster:namespace:pod_{resource}:active:kube_pod_container_resource_{kind}"
        ] = [value]
        expected[f"namespace_{resource}:kube_pod_container_resource_{kind}:sum"] = [
            value
        ]
    for direction, rate in _NETWORK_RATES.items():
        expected[f"instance:node_network_{direction}_bytes:rate:sum"] = [
            2 * rate * RATE_3M
        ]
        expected[f"instance:node_network_{direction}_bytes_excluding_lo:rate5m"] = [
            rate * RATE
        ]
        expected[f"instance:node_network_{direction}_drop_excluding_lo:rate5m"] = [
            rate / 100 * RATE
        ]
    for phase in _SCHEDULER_PHASES:
        expected[
            f"cluster_quantile:scheduler_{phase}_duration_seconds:histogram_quantile"
        ] = quantiles
    for window in ("5m", "30m", "1h", "2h", "6h", "1d", "3d"):
        expected[f"apiserver_request:burnrate{window}"] = [0.2, 0.4]
    for rollup, rates in {
        "code_verb:apiserver_request_total": rates_by_code,
        "cluster_verb_scope:apiserver_request_slo_duration_seconds_count": [10, 10],
        "cluster_verb_scope_le:apiserver_request_slo_duration_seconds_bucket": [
            9,
            10,
            10,
        ]
        * 2,
    }.items():
        expected[f"{rollup}:increase1h"] = [rate * SO_FAR for rate in rates]
        expected[f"{rollup}:increase30d"] = [rate * MONTH for rate in rates]
    return expected


# One panel per family. A counter equal to time squared grows at 840 + 870 per second between its last two
# samples, but at 270 + 570 between the two samples selected by a five-minute subquery.
EXPECTED_PANEL_VALUES = {
    "cluster/cpu requests commitment": 0.25,
    "cluster/memory utilisation": 0.75,
    "namespaces/workloads": 4,
    "namespaces/cpu usage of requests": 0.5,
    "namespaces/cpu usage of declared requests": 0.4,
    "namespaces/memory usage of limits": 30 / 160,
    "pods/memory usage of limits": 0.25,
    "containers/container_memory_cache": 20,
    "node pods/memory usage of requests": 0.5,
    "workloads/cpu usage of limits": 0.25,
    "workload pods/memory usage": 40,
    "pods/receive bytes sum": 1710,
    "workloads/receive bytes avg": 1710,
    "namespace network/receive bytes avg": 840,
    "workload pod network/receive bytes sum": 840,
    "node network/retransmitted share": 0.1,
    "pods/disk operations per second": 20 * RATE,
    "containers/disk operations on any device": 30 * RATE,
    "volumes/used percent": 75,
    "nodes/memory used": 78,
    "nodes/transmit bits per second": 1600 * RATE,
    "node saturation/instance:node_load1_per_cpu:ratio": 1.5,
    "cluster saturation/instance:node_cpu_utilisation:rate5m": 1 - 0.6 * RATE,
    "apiserver/error budget": -29,
    "kube-proxy/up": 2,
    "kubelet/kubelet_pleg_relist_duration_seconds p99": 1.98,
    "alert routers/alertmanager_notification_latency_seconds mean": 1.5,
    "name servers/requests": 50 * RATE,
    "proxies/pulsar_proxy_binary_ops rate": 4,
    "brokers/cache hit percent": 75,
    "ledger read cache/misses per hundred hits": 4,
}
