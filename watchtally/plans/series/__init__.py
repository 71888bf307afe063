"""General-purpose queries on the sample store: series selection, label values, rates and statistics."""
