"""Usage and capacity jobs for pods, nodes, quotas and volumes."""
