"""Jobs that write output: the reporting snapshot, dashboard results, data quality checks and late-data backfills."""
