"""Synthetic series for every standard alert: just past its threshold when unhealthy, just within it when healthy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from tests.build import BASE_TIME
from tests.scenes import (
    Series,
    counter,
    cycle,
    gauge,
    histogram,
    line,
    replicate_gauge,
    step_function,
)

INFO, WARN, PAGE = "info", "warning", "critical"
STATE = {"job": "kube-state-metrics"}
API = {"job": "apiserver"}
state = partial(gauge, **STATE)
node = partial(gauge, job="node-exporter")
filesystem_gauge = partial(node, fstype="ext4", mountpoint="/data")
volume_gauge = partial(gauge, job="kubelet", namespace="n", persistentvolumeclaim="v")


class AlertCase(NamedTuple):
    """An alert test case: alert name, severity, minutes from pending to firing, and input series."""

    name: str
    severity: str
    minutes: float
    scene: list[Series]


def all_cases() -> list[AlertCase]:
    generators = (
        _workload_cases,
        _capacity_cases,
        _api_cases,
        _kubelet_cases,
        _etcd_cases,
        _node_cases,
        _alertmanager_cases,
        _prometheus_cases,
        _operator_cases,
    )
    return [
        AlertCase(*case)
        for generator in (
            *generators,
            _ceph_cases,
            _ceph_flag_cases,
            _pulsar_cases,
            _office_cases,
        )
        for case in generator()
    ]


def _workload_cases() -> Iterator[tuple]:
    waiting_metric = "kube_pod_container_status_waiting_reason"
    yield "KubePodCrashLooping", WARN, 15, state(
        waiting_metric, cycle(1, 0), 0, reason="CrashLoopBackOff"
    )
    yield "KubeContainerWaiting", WARN, 60, state(
        waiting_metric, 1, 0, reason="ErrImagePull"
    )
    owners = state("kube_pod_owner", 1, None, owner_kind="Node") + state(
        "kube_pod_owner", None, 1, owner_kind="Job"
    )
    yield "KubePodNotReady", WARN, 15, state(
        "kube_pod_status_phase", 1, phase="Pending"
    ) + owners
    for kind in ("Deployment", "StatefulSet"):
        observed = state(f"kube_{kind.lower()}_status_observed_generation", 1, 2)
        yield f"Kube{kind}GenerationMismatch", WARN, 15, observed + state(
            f"kube_{kind.lower()}_metadata_generation", 2
        )
    replicas = state("kube_deployment_spec_replicas", 3) + state(
        "kube_deployment_status_replicas_available", 2
    )
    replicas += state("kube_deployment_status_replicas_updated", 1, step_function(120))
    yield "KubeDeploymentReplicasMismatch", WARN, 15, replicas
    stalled_rollout = state("kube_statefulset_status_replicas_updated", 1)
    ready = state("kube_statefulset_status_replicas", 3) + state(
        "kube_statefulset_status_replicas_ready", 2, 3
    )
    yield "KubeStatefulSetReplicasMismatch", WARN, 15, ready + stalled_rollout
    revisions = state("kube_statefulset_status_current_revision", 1, revision="a")
    revisions += state("kube_statefulset_status_update_revision", None, 1, revision="a")
    yield "KubeStatefulSetUpdateNotRolledOut", WARN, 15, revisions + state(
        "kube_statefulset_replicas", 3
    ) + stalled_rollout

    desired = state("kube_daemonset_status_desired_number_scheduled", 4)
    updated = desired + state("kube_daemonset_status_updated_number_scheduled", 4)
    yield "KubeDaemonSetRolloutStuck", WARN, 15, updated + state(
        "kube_daemonset_status_number_available", 3, 4
    )
    yield "KubeDaemonSetNotScheduled", WARN, 10, desired + state(
        "kube_daemonset_status_current_number_scheduled", 3, 4
    )
    yield "KubeDaemonSetMisScheduled", WARN, 15, state(
        "kube_daemonset_status_number_misscheduled", 1, 0
    )
    start_time = state(
        "kube_job_status_start_time",
        BASE_TIME.timestamp() - 43_000,
        BASE_TIME.timestamp() - 41_000,
    )
    yield "KubeJobNotCompleted", WARN, 0, start_time + state(
        "kube_job_status_active", 1
    )
    yield "KubeJobFailed", WARN, 15, state("kube_job_failed", 1, 0)
    replica_counts = {"status_desired": 5, "status_current": 2, "spec_min": 1}
    hpa = [
        series
        for name, n in replica_counts.items()
        for series in state(f"kube_horizontalpodautoscaler_{name}_replicas", n)
    ]
    yield "KubeHpaReplicasMismatch", WARN, 15, hpa + state(
        "kube_horizontalpodautoscaler_spec_max_replicas", 3, 2
    )
    yield "KubeHpaMaxedOut", WARN, 15, hpa + state(
        "kube_horizontalpodautoscaler_spec_max_replicas", 2, 3
    )


def _capacity_cases() -> Iterator[tuple]:
    for title, resource in (("CPU", "cpu"), ("Memory", "memory")):
        nodes = replicate_gauge(
            2, "kube_node_status_allocatable", 5, "node", resource=resource, **STATE
        )
        requests = state(
            "kube_pod_container_resource_requests", 5.1, 5, resource=resource
        )
        yield f"Kube{title}Overcommit", WARN, 10, nodes + requests + state(
            "kube_pod_status_phase", 1, phase="Running"
        )
        request_quota = state(
            "kube_resourcequota", 15.1, 15, type="hard", resource=f"requests.{resource}"
        )
        yield f"Kube{title}QuotaOvercommit", WARN, 5, nodes + request_quota
    hard_quota = state("kube_resourcequota", 100, type="hard")
    used_quota = partial(state, "kube_resourcequota", type="used")
    yield "KubeQuotaAlmostFull", INFO, 15, hard_quota + used_quota(91, 90)
    yield "KubeQuotaFullyUsed", INFO, 15, hard_quota + used_quota(100, 101)
    yield "KubeQuotaExceeded", WARN, 15, hard_quota + used_quota(101, 100)
    throttled = counter(
        "container_cpu_cfs_throttled_periods_total", 26, 25, container="c"
    )
    yield "CPUThrottlingHigh", INFO, 15, throttled + counter(
        "container_cpu_cfs_periods_total", 100, container="c"
    )

    space_metrics = ("available_bytes", "capacity_bytes", "used_bytes")
    inode_metrics = ("inodes_free", "inodes", "inodes_used")
    for title, metrics in (("", space_metrics), ("Inodes", inode_metrics)):
        free, size, used = (
            partial(volume_gauge, f"kubelet_volume_stats_{metric}")
            for metric in metrics
        )
        name = f"KubePersistentVolume{title}FillingUp"
        yield name, PAGE, 1, free(2.9, 3 if title else 10) + size(100) + used(1)
        yield name, WARN, 60, free(line(14.9, -5e-5), line(14.9, -4e-5)) + size(
            100
        ) + used(1)
    size = volume_gauge("kubelet_volume_stats_capacity_bytes", 100)
    yield "KubePersistentVolumeFillingUp", PAGE, 1, size + volume_gauge(
        "kubelet_volume_stats_available_bytes", 9.9, 10
    )
    yield "KubePersistentVolumeErrors", PAGE, 5, state(
        "kube_persistentvolume_status_phase", 1, 0, phase="Failed"
    )
    rbd_volume = size + volume_gauge(
        "kube_persistentvolumeclaim_info", 1, storageclass="s"
    )
    rbd_volume += gauge(
        "kube_storageclass_info", 1, storageclass="s", provisioner="rbd.csi.example"
    )
    yield "PersistentVolumeUsageNearFull", WARN, 0.5, rbd_volume + volume_gauge(
        "kubelet_volume_stats_used_bytes", 76, 75
    )
    yield "PersistentVolumeUsageCritical", PAGE, 0.5, rbd_volume + volume_gauge(
        "kubelet_volume_stats_used_bytes", 86, 85
    )


def _api_cases() -> Iterator[tuple]:
    yield "Watchdog", "none", 0, gauge("up", 1, None)
    quota = state("kube_resourcequota", 1, type="hard") + state(
        "kube_resourcequota", 1, 0, type="used"
    )
    yield "InfoInhibitor", "none", 0, quota
    yield "TargetDown", WARN, 10, replicate_gauge(8, "up", 1) + gauge("up", 0) + gauge(
        "up", None, 1, instance="tenth"
    )
    jobs = {
        "API": "apiserver",
        "let": "kubelet",
        "Scheduler": "kube-scheduler",
        "Proxy": "kube-proxy",
    }
    for title, job in {**jobs, "ControllerManager": "kube-controller-manager"}.items():
        yield f"Kube{title}Down", PAGE, 15, gauge("up", 0, 1, job=job)
    build = partial(gauge, "kubernetes_build_info")
    builds = (
        build(1, git_version="v1.28.1")
        + build(1, git_version="v1.28.9")
        + build(1, None, git_version="v1.29.1")
    )
    yield "KubeVersionMismatch", WARN, 15, builds
    requests = partial(counter, "rest_client_requests_total")
    yield "KubeClientErrors", WARN, 15, requests(99, code="200") + requests(
        1.1, 0.9, code="503"
    )
    writes = partial(counter, "apiserver_request_total", verb="PUT", **API)
    for severity, minutes, percent in (
        (PAGE, 2, 14.4),
        (PAGE, 15, 6),
        (WARN, 60, 3),
        (WARN, 180, 1),
    ):
        failed = writes(
            1.02 * percent, 0.98 * (6 if severity == PAGE else 1), code="500"
        )
        yield "KubeAPIErrorBudgetBurn", severity, minutes, failed + writes(
            100 - percent, 99, code="200"
        )
    cert_ttl = partial(
        histogram, "apiserver_client_certificate_expiration_seconds", level=0.01, **API
    )
    yield "KubeClientCertificateExpiration", WARN, 5, cert_ttl(604_000, 605_000)
    yield "KubeClientCertificateExpiration", PAGE, 5, cert_ttl(86_000, 87_000)
    yield "KubeAggregatedAPIErrors", WARN, 0, counter(
        "aggregator_unavailable_apiservice_total", 4.1 / 570, 3.9 / 570
    )
    yield "KubeAggregatedAPIDown", WARN, 5, gauge(
        "aggregator_unavailable_apiservice", 0.16, 0.14
    )
    terminations = counter("apiserver_request_terminations_total", 21, 19, **API)
    yield "KubeAPITerminatedRequests", WARN, 5, terminations + counter(
        "apiserver_request_total", 80, **API
    )
    for title in ("List", "Watch"):
        requests = partial(
            counter, f"kube_state_metrics_{title.lower()}_total", **STATE
        )
        yield f"KubeStateMetrics{title}Errors", PAGE, 15, requests(99) + requests(
            1.1, 0.9, result="error"
        )
    shards = state("kube_state_metrics_total_shards", 2)
    ordinal = partial(state, "kube_state_metrics_shard_ordinal")
    yield "KubeStateMetricsShardingMismatch", PAGE, 15, shards + state(
        "kube_state_metrics_total_shards", 3, 2, pod="b"
    )
    ordinals = ordinal(0, shard_ordinal="0") + ordinal(None, 1, shard_ordinal="1")
    yield "KubeStateMetricsShardsMissing", PAGE, 15, shards + ordinals


def _kubelet_cases() -> Iterator[tuple]:
    ready = partial(
        state, "kube_node_status_condition", condition="Ready", status="true"
    )
    yield "KubeNodeNotReady", WARN, 15, ready(0, 1)
    yield "KubeNodeReadinessFlapping", WARN, 15, ready(
        cycle(*[0] * 9, *[1] * 9), cycle(*[0] * 15, *[1] * 15)
    )
    taint = partial(state, "kube_node_spec_taint", effect="NoSchedule")
    taints = taint(1, key="node.kubernetes.io/unreachable") + taint(
        None, 1, key="ToBeDeletedByClusterAutoscaler"
    )
    yield "KubeNodeUnreachable", WARN, 15, taints
    pods = replicate_gauge(
        19, "kube_pod_status_phase", 1, "pod", phase="Running", **STATE
    )
    pods += replicate_gauge(19, "kube_pod_info", 1, "pod", node="n", **STATE)
    yield "KubeletTooManyPods", INFO, 15, pods + state(
        "kube_node_status_capacity", 19, 20, node="n", resource="pods"
    )
    node_name = gauge("kubelet_node_name", 1, job="kubelet", node="n")
    latency = partial(histogram, job="kubelet")
    yield "KubeletPlegDurationHigh", WARN, 5, node_name + latency(
        "kubelet_pleg_relist_duration_seconds", 10.1, 9.9
    )
    yield "KubeletPodStartUpLatencyHigh", WARN, 15, node_name + latency(
        "kubelet_pod_worker_duration_seconds", 61, 59
    )
    for side in ("Client", "Server"):
        cert_ttl = partial(
            gauge, f"kubelet_certificate_manager_{side.lower()}_ttl_seconds"
        )
        yield f"Kubelet{side}CertificateExpiration", WARN, 0, cert_ttl(604_799, 604_800)
        yield f"Kubelet{side}CertificateExpiration", PAGE, 0, cert_ttl(86_399, 86_400)
    for side, prefix in (
        ("Client", "kubelet_certificate_manager_client"),
        ("Server", "kubelet_server"),
    ):
        yield f"Kubelet{side}CertificateRenewalErrors", WARN, 15, counter(
            f"{prefix}_expiration_renew_errors", 0.01, 0
        )


def _etcd_cases() -> Iterator[tuple]:
    etcd_gauge, etcd_counter, latency = (
        partial(factory, job="kube-etcd") for factory in (gauge, counter, histogram)
    )
    yield "etcdMembersDown", PAGE, 10, etcd_gauge("up", 0, 1)
    yield "etcdMembersDown", PAGE, 10, etcd_counter(
        "etcd_network_peer_sent_failures_total", 0.014, 0.013, To="peer"
    )
    peers = etcd_gauge("up", 0, instance="b") + etcd_gauge("up", 1, instance="c")
    yield "etcdInsufficientMembers", PAGE, 3, peers + etcd_gauge("up", 0, 1)
    yield "etcdNoLeader", PAGE, 1, etcd_gauge("etcd_server_has_leader", 0, 1)
    leader_changes = etcd_gauge(
        "etcd_server_leader_changes_seen_total", step_function(180), step_function(300)
    )
    yield "etcdHighNumberOfLeaderChanges", WARN, 5, leader_changes
    requests = partial(etcd_counter, "grpc_server_handled_total")
    yield "etcdHighNumberOfFailedGRPCRequests", WARN, 10, requests(99) + requests(
        1.1, 0.9, grpc_code="Internal"
    )
    yield "etcdHighNumberOfFailedGRPCRequests", PAGE, 5, requests(95) + requests(
        5.1, 4.9, grpc_code="DataLoss"
    )
    yield "etcdHighNumberOfFailedProposals", WARN, 15, etcd_counter(
        "etcd_server_proposals_failed_total", 5.2, 5.1
    )
    yield "etcdGRPCRequestsSlow", PAGE, 10, latency(
        "grpc_server_handling_seconds", 0.16, 0.14, grpc_type="unary"
    )
    yield "etcdMemberCommunicationSlow", WARN, 10, latency(
        "etcd_network_peer_round_trip_time_seconds", 0.16, 0.14
    )
    yield "etcdHighFsyncDurations", WARN, 10, latency(
        "etcd_disk_wal_fsync_duration_seconds", 0.51, 0.49
    )
    yield "etcdHighFsyncDurations", PAGE, 10, latency(
        "etcd_disk_wal_fsync_duration_seconds", 1.01, 0.99
    )
    yield "etcdHighCommitDurations", WARN, 10, latency(
        "etcd_disk_backend_commit_duration_seconds", 0.26, 0.24
    )
    size = partial(gauge, "etcd_mvcc_db_total_size_in_bytes")
    quota = gauge("etcd_server_quota_backend_bytes", 1000)
    yield "etcdDatabaseQuotaLowSpace", PAGE, 10, size(951, 950) + quota
    yield "etcdExcessiveDatabaseGrowth", WARN, 10, size(
        line(0, 0.07), line(0, 0.06)
    ) + quota
    in_use = gauge("etcd_mvcc_db_total_size_in_use_in_bytes", 49, 50)
    yield "etcdDatabaseHighFragmentationRatio", WARN, 10, size(100) + in_use


def _node_cases() -> Iterator[tuple]:
    writable = filesystem_gauge("node_filesystem_readonly", 0)
    for title, free_metric, size_metric, thresholds, minutes in (
        (
            "Space",
            "node_filesystem_avail_bytes",
            "node_filesystem_size_bytes",
            (15, 10),
            30,
        ),
        ("Files", "node_filesystem_files_free", "node_filesystem_files", (40, 20), 60),
    ):
        base_series = filesystem_gauge(size_metric, 100) + writable
        for severity, threshold, hours, min_free in zip(
            (WARN, PAGE), thresholds, (24, 4), (5, 3)
        ):
            fast, slow = (
                line(threshold - 0.1, -factor * threshold / (3600 * hours))
                for factor in (1.05, 0.7)
            )
            yield f"NodeFilesystem{title}FillingUp", severity, 60, filesystem_gauge(
                free_metric, fast, slow
            ) + base_series
            yield f"NodeFilesystemAlmostOutOf{title}", severity, minutes, filesystem_gauge(
                free_metric, min_free - 0.1, min_free
            ) + base_series
    for direction in ("receive", "transmit"):
        traffic = counter(f"node_network_{direction}_errs_total", 1.1, 0.9) + counter(
            f"node_network_{direction}_packets_total", 100
        )
        yield f"NodeNetwork{direction.title()}Errs", WARN, 60, traffic
    yield "NodeNetworkInterfaceFlapping", WARN, 2, node(
        "node_network_up", cycle(0, 1), cycle(0, 1, 1), device="eth0"
    )
    conntrack = gauge("node_nf_conntrack_entries", 76, 75) + gauge(
        "node_nf_conntrack_entries_limit", 100
    )
    yield "NodeHighNumberConntrackEntriesUsed", WARN, 0, conntrack
    yield "NodeTextFileCollectorScrapeError", WARN, 0, node(
        "node_textfile_scrape_error", 1, 0
    )
    yield "NodeClockSkewDetected", WARN, 10, node(
        "node_timex_offset_seconds", -0.051, line(-9, 0.001)
    )
    clock_sync = node("node_timex_sync_status", cycle(0, 1)) + node(
        "node_timex_maxerror_seconds", 16, 15
    )
    yield "NodeClockNotSynchronising", WARN, 10, clock_sync
    disks = partial(node, "node_md_disks", device="md0")
    required = node("node_md_disks_required", 2, device="md0")
    yield "NodeRAIDDegraded", PAGE, 15, required + disks(1, 2, state="active")
    yield "NodeRAIDDiskFailure", WARN, 0, disks(1, 0, state="failed")
    for severity, threshold in ((WARN, 70), (PAGE, 90)):
        descriptors = node("node_filefd_allocated", threshold + 1, threshold) + node(
            "node_filefd_maximum", 100
        )
        yield "NodeFileDescriptorLimit", severity, 15, descriptors


def _alertmanager_cases() -> Iterator[tuple]:
    alertmanager = partial(gauge, job="alertmanager")
    yield "AlertmanagerFailedReload", PAGE, 10, alertmanager(
        "alertmanager_config_last_reload_successful", 0, cycle(1, 0)
    )
    peers = alertmanager("alertmanager_cluster_members", 1, 2) + alertmanager(
        "alertmanager_cluster_members", 2, instance="b"
    )
    yield "AlertmanagerMembersInconsistent", PAGE, 15, peers
    sent = counter("alertmanager_notifications_total", 100)
    notifications = sent + counter("alertmanager_notifications_failed_total", 1.1, 0.9)
    yield "AlertmanagerFailedToSendAlerts", WARN, 5, notifications
    yield "AlertmanagerClusterFailedToSendAlerts", PAGE, 5, notifications
    hashes = alertmanager("alertmanager_config_hash", 7, 8) + alertmanager(
        "alertmanager_config_hash", 8, instance="b"
    )
    yield "AlertmanagerConfigInconsistent", PAGE, 20, hashes
    yield "AlertmanagerClusterDown", PAGE, 5, alertmanager(
        "up", cycle(0, 0, 1), cycle(0, 1)
    ) + alertmanager("up", 1, instance="b")
    restarts = alertmanager(
        "process_start_time_seconds", step_function(110), step_function(150)
    )
    yield "AlertmanagerClusterCrashlooping", PAGE, 5, restarts + replicate_gauge(
        2, "up", 1, job="alertmanager"
    )
    yield "ConfigReloaderSidecarErrors", WARN, 10, gauge(
        "reloader_last_reload_successful", 0, 1, namespace="n"
    )


def _prometheus_cases() -> Iterator[tuple]:
    def prom_gauge(metric: str, *values) -> list[Series]:
        return gauge(f"prometheus_{metric}", *values)

    def prom_counter(metric: str, *rates: float, **labels: str) -> list[Series]:
        return counter(f"prometheus_{metric}_total", *(rates or (0.01, 0)), **labels)

    queue = prom_gauge("notifications_queue_length", line(0, 0.5), line(0, 0.2))
    queue += prom_gauge("notifications_queue_capacity", 1000)
    sent = prom_counter("notifications_sent", 100, alertmanager="a")
    errors = partial(prom_counter, "notifications_errors", alertmanager="a")
    lag = prom_gauge("remote_storage_highest_timestamp_in_seconds", 121, 120)
    lag += gauge(
        "prometheus_remote_storage_queue_highest_sent_timestamp_seconds",
        0,
        remote_name="r",
    )
    remote_samples = prom_counter(
        "remote_storage_samples_failed", 1.1, 0.9
    ) + prom_counter("remote_storage_samples", 99)
    shards = prom_gauge("remote_storage_shards_desired", 6, 5) + prom_gauge(
        "remote_storage_shards_max", 5
    )
    for name, *rest in (
        (
            "BadConfig",
            PAGE,
            10,
            prom_gauge("config_last_reload_successful", 0, cycle(1, 0)),
        ),
        ("NotificationQueueRunningFull", WARN, 15, queue),
        ("ErrorSendingAlertsToSomeAlertmanagers", WARN, 15, sent + errors(1.1, 0.9)),
        ("ErrorSendingAlertsToAnyAlertmanager", PAGE, 15, sent + errors(3.1, 2.9)),
        (
            "NotConnectedToAlertmanagers",
            WARN,
            10,
            prom_gauge("notifications_alertmanagers_discovered", 0, 1),
        ),
        (
            "NotIngestingSamples",
            WARN,
            10,
            prom_counter("tsdb_head_samples_appended", 0)
            + prom_gauge("rule_group_rules", 1, 0),
        ),
        (
            "HighQueryLoad",
            WARN,
            15,
            prom_gauge("engine_queries", 81, 80)
            + prom_gauge("engine_queries_concurrent_max", 100),
        ),
        ("RemoteStorageFailures", PAGE, 15, remote_samples),
        ("RemoteWriteBehind", PAGE, 15, lag),
        ("RemoteWriteDesiredShards", WARN, 15, shards),
        ("TSDBReloadsFailing", WARN, 240, prom_counter("tsdb_reloads_failures")),
        ("TSDBCompactionsFailing", WARN, 240, prom_counter("tsdb_compactions_failed")),
        (
            "DuplicateTimestamps",
            WARN,
            10,
            prom_counter("target_scrapes_sample_duplicate_timestamp"),
        ),
        (
            "OutOfOrderTimestamps",
            WARN,
            10,
            prom_counter("target_scrapes_sample_out_of_order"),
        ),
        ("RuleFailures", PAGE, 15, prom_counter("rule_evaluation_failures")),
        (
            "MissingRuleEvaluations",
            WARN,
            15,
            prom_counter("rule_group_iterations_missed"),
        ),
        (
            "TargetLimitHit",
            WARN,
            15,
            prom_counter("target_scrape_pool_exceeded_target_limit"),
        ),
        (
            "LabelLimitHit",
            WARN,
            15,
            prom_counter("target_scrape_pool_exceeded_label_limits"),
        ),
        (
            "ScrapeBodySizeLimitHit",
            WARN,
            15,
            prom_counter("target_scrapes_exceeded_body_size_limit"),
        ),
        (
            "ScrapeSampleLimitHit",
            WARN,
            15,
            prom_counter("target_scrapes_exceeded_sample_limit"),
        ),
        ("TargetSyncFailure", PAGE, 5, prom_counter("target_sync_failed")),
    ):
        yield f"Prometheus{name}", *rest


def _operator_cases() -> Iterator[tuple]:
    def build_error_counters(
        error_metric: str, total_metric: str, percent: int
    ) -> list[Series]:
        failed = counter(
            f"prometheus_operator_{error_metric}_total", percent + 1, percent - 1
        )
        return failed + counter(f"prometheus_operator_{total_metric}_total", 100)

    for name, *rest in (
        (
            "ListErrors",
            15,
            build_error_counters("list_operations_failed", "list_operations", 40),
        ),
        (
            "WatchErrors",
            15,
            build_error_counters("watch_operations_failed", "watch_operations", 40),
        ),
        (
            "ReconcileErrors",
            10,
            build_error_counters("reconcile_errors", "reconcile_operations", 10),
        ),
        (
            "SyncFailed",
            10,
            gauge("prometheus_operator_syncs", 1, cycle(0, 1), status="failed"),
        ),
        (
            "NodeLookupErrors",
            10,
            counter("prometheus_operator_node_address_lookup_errors_total", 0.12, 0.11),
        ),
        ("NotReady", 5, gauge("prometheus_operator_ready", 0, cycle(1, 0))),
        (
            "RejectedResources",
            5,
            gauge(
                "prometheus_operator_managed_resources",
                1,
                cycle(0, 1),
                state="rejected",
            ),
        ),
    ):
        yield f"PrometheusOperator{name}", WARN, *rest


def _ceph_cases() -> Iterator[tuple]:
    def build_traffic(kind: str, *rates: float) -> list[Series]:
        return counter(f"node_network_receive_{kind}_total", *rates) + counter(
            f"node_network_transmit_{kind}_total", 0
        )

    flag = partial(gauge, "ceph_health_detail")
    osd_metadata = gauge("ceph_osd_metadata", 1, hostname="h")
    monitors = replicate_gauge(3, "ceph_mon_metadata", 1) + replicate_gauge(
        2, "ceph_mon_quorum_status", 1
    )
    monitors += gauge("ceph_mon_quorum_status", 0, 1)
    osds = (
        replicate_gauge(9, "ceph_osd_up", 1)
        + gauge("ceph_osd_up", 0)
        + gauge("ceph_osd_up", None, 1, instance="x")
    )
    placement_groups = gauge("ceph_osd_numpg", 131, 129) + gauge(
        "ceph_osd_numpg", 69, 71, ceph_daemon="other"
    )
    pool = gauge("ceph_pool_metadata", 1, name="p") + gauge("ceph_pg_total", 8)
    root_gauge = partial(gauge, mountpoint="/")
    root_space = root_gauge("node_filesystem_avail_bytes", 4, 5) + root_gauge(
        "node_filesystem_size_bytes", 100
    )
    free_space = gauge(
        "node_filesystem_free_bytes",
        line(400_000, -1),
        line(700_000, -1),
        device="/dev/a",
    )
    mtus = replicate_gauge(2, "node_network_mtu_bytes", 1500) + gauge(
        "node_network_mtu_bytes", 9000, 1500, instance="2"
    )
    for name, *rest in (
        ("HealthError", PAGE, 5, gauge("ceph_health_status", 2, 1)),
        ("HealthWarning", WARN, 15, gauge("ceph_health_status", 1, 2)),
        ("MonDownQuorumAtRisk", PAGE, 0.5, monitors + flag(1, name="MON_DOWN")),
        ("MonDown", WARN, 0.5, monitors),
        ("OSDDownHigh", PAGE, 5, osds),
        (
            "OSDFlapping",
            WARN,
            0,
            osd_metadata + gauge("ceph_osd_up", cycle(0, 1.1), cycle(0, 0, 1)),
        ),
        ("PGImbalance", WARN, 5, osd_metadata + placement_groups),
        ("MgrPrometheusModuleInactive", PAGE, 1, gauge("up", 0, 1, job="ceph")),
        ("PGsInactive", PAGE, 5, pool + gauge("ceph_pg_active", 7, 8)),
        ("PGsUnclean", WARN, 15, pool + gauge("ceph_pg_clean", 7, 8)),
        (
            "PGUnavilableBlockingIO",
            PAGE,
            1,
            flag(1, name="PG_AVAILABILITY") + flag(0, 1, name="OSD_DOWN"),
        ),
        (
            "ObjectMissing",
            PAGE,
            0.5,
            osd_metadata + flag(1, name="OBJECT_UNFOUND") + gauge("ceph_osd_up", 1, 0),
        ),
        ("SlowOps", WARN, 0.5, gauge("ceph_healthcheck_slow_ops", 1, 0)),
        (
            "DaemonSlowOps",
            WARN,
            0.5,
            gauge("ceph_daemon_health_metrics", 1, 0, type="SLOW_OPS"),
        ),
        ("NodeRootFilesystemFull", PAGE, 5, root_space),
        (
            "NodeNetworkPacketDrops",
            WARN,
            0,
            build_traffic("drop", 20, 19) + build_traffic("packets", 3000),
        ),
        (
            "NodeNetworkPacketErrors",
            WARN,
            0,
            build_traffic("errs", 1.1, 0.9) + build_traffic("packets", 10_000),
        ),
        (
            "NodeNetworkBondDegraded",
            WARN,
            0,
            gauge("node_bonding_slaves", 2) + gauge("node_bonding_active", 1, 2),
        ),
        (
            "NodeDiskspaceWarning",
            WARN,
            0,
            free_space + gauge("node_uname_info", 1, nodename="n"),
        ),
        (
            "NodeInconsistentMTU",
            WARN,
            0,
            mtus + replicate_gauge(3, "node_network_up", 1),
        ),
    ):
        yield f"Ceph{name}", *rest


def _ceph_flag_cases() -> Iterator[tuple]:
    # Maps (severity, minutes to firing) to whitespace-separated "alert:health flag" pairs.
    flags = {
        (WARN, 0): "PoolBackfillFull:POOL_BACKFILLFULL",
        (
            WARN,
            0.5,
        ): "OSDReadErrors:BLUESTORE_SPURIOUS_READ_ERRORS OSDTooManyRepairs:OSD_TOO_MANY_REPAIRS",
        (
            WARN,
            1,
        ): """
            DeviceFailurePredicted:DEVICE_HEALTH DeviceFailureRelocationIncomplete:DEVICE_HEALTH_IN_USE
            FilesystemInsufficientStandby:MDS_INSUFFICIENT_STANDBY FilesystemMDSRanksLow:MDS_UP_LESS_THAN_MAX
            MonClockSkew:MON_CLOCK_SKEW OSDBackfillFull:OSD_BACKFILLFULL
            OSDInternalDiskSizeMismatch:BLUESTORE_DISK_SIZE_MISMATCH OSDTimeoutsClusterNetwork:OSD_SLOW_PING_TIME_BACK
            OSDTimeoutsPublicNetwork:OSD_SLOW_PING_TIME_FRONT PGsHighPerOSD:TOO_MANY_PGS""",
        (
            WARN,
            5,
        ): """
            MonDiskspaceLow:MON_DISK_LOW OSDDown:OSD_DOWN OSDHostDown:OSD_HOST_DOWN OSDNearFull:OSD_NEARFULL
            PGNotDeepScrubbed:PG_NOT_DEEP_SCRUBBED PGNotScrubbed:PG_NOT_SCRUBBED PoolNearFull:POOL_NEAR_FULL""",
        (
            PAGE,
            1,
        ): """
            DaemonCrash:RECENT_CRASH DeviceFailurePredictionTooHigh:DEVICE_HEALTH_TOOMANY FilesystemDamaged:MDS_DAMAGE
            FilesystemDegraded:FS_DEGRADED FilesystemFailureNoStandby:FS_WITH_FAILED_MDS FilesystemOffline:MDS_ALL_DOWN
            FilesystemReadOnly:MDS_HEALTH_READ_ONLY MonDiskspaceCritical:MON_DISK_CRIT OSDFull:OSD_FULL
            PGBackfillAtRisk:PG_BACKFILL_FULL PGRecoveryAtRisk:PG_RECOVERY_FULL PoolFull:POOL_FULL""",
        (
            PAGE,
            5,
        ): "MgrModuleCrash:RECENT_MGR_MODULE_CRASH PGsDamaged:OSD_SCRUB_ERRORS PGsDamaged:PG_DAMAGED",
    }
    for (severity, minutes), pairs in flags.items():
        for name, flag in (pair.split(":") for pair in pairs.split()):
            yield f"Ceph{name}", severity, minutes, gauge(
                "ceph_health_detail", 1, 0, name=flag
            )


def _pulsar_cases() -> Iterator[tuple]:
    blocked = gauge("pulsar_subscription_blocked_on_unacked_messages", 2, 1)
    yield "subscription-blocked-on-unacked-messages", PAGE, 1, blocked
    yield "unacked-message-high", PAGE, 1, gauge(
        "pulsar_subscription_unacked_messages", 101, 100
    )
    yield "zookeeper-write-latency-high", WARN, 1, gauge(
        "zookeeper_server_requests_latency_ms", 501, 500
    )
    yield "bookkeeper-add-latency-high", WARN, 1, gauge(
        "bookkeeper_server_ADD_ENTRY_REQUEST", 1501, 1500
    )
    yield "bookkeeper-read-latency-high", WARN, 1, gauge(
        "bookkeeper_server_READ_ENTRY_REQUEST", 1001, 1000
    )
    yield "bookkeeper-bookie-readonly", WARN, 1, gauge("bookie_SERVER_STATUS", 0, 1)
    for client_type, direction in (("producers", "in"), ("consumers", "out")):
        yield f"{client_type}-high", WARN, 1, gauge(
            f"pulsar_{client_type}_count", 501, 500
        )
        yield f"{direction}-rate-high", WARN, 1, gauge(
            f"pulsar_rate_{direction}", 5001, 5000
        )


def _office_cases() -> Iterator[tuple]:
    viewers_metric = "document_active_views_active_count_total"
    for name, metric, thresholds in (
        ("Open Docs by Pod", "kit_assigned_count", (5, 8, 10)),
        ("Open Docs by Namespace", "kit_assigned_count", (50, 200, 500)),
        ("Viewers by Pod", viewers_metric, (60, 80, 100)),
        ("Viewers by Namespace", viewers_metric, (5000, 12_000, 15_000)),
        ("Viewers by Document", "doc_views_active", (30, 40, 50)),
    ):
        for severity, threshold in zip((INFO, WARN, PAGE), thresholds):
            yield f"Office {name}", severity, 1, gauge(
                metric, threshold + 1, threshold
            ) + gauge("doc_info", 1)
    tiered_errors = dict.fromkeys(
        ("storage_connection", "service_unavailable"), {INFO: 0, WARN: 2, PAGE: 50}
    )
    warn_only_errors = (
        "storage_space_low",
        "bad_request",
        "bad_argument",
        "unauthorized_request",
        "parse_error",
    )
    for error_type, thresholds in (
        tiered_errors | dict.fromkeys(warn_only_errors, {WARN: 0})
    ).items():
        for severity, threshold in thresholds.items():
            errors = counter(
                f"error_{error_type}", (threshold + 0.1) / 30, 0.99 * threshold / 30
            )
            yield f"Office Error {error_type.title().replace('_', '')}", severity, 0, errors
    yield "Office NoProcess", PAGE, 1, gauge("coolwsd_count", 0, 1)
    for severity in (WARN, PAGE):
        open_docs = gauge("doc_info", 1, key="k", pod="a") + gauge(
            "doc_info", 1, None, key="k", pod="b"
        )
        yield "Office DocumentsOpenSimultaneously", severity, 0, open_docs
