"""API server SLOs: request counts, latency, error budget burn and availability."""
