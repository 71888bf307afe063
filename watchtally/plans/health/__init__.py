"""Health checks for targets, the control plane, nodes, workloads, storage and services.

A check's ``firing`` column indicates whether its condition has held long enough to trigger an alert.
"""
