"""Statistical jobs. Each first aggregates the rows to sufficient statistics in Spark and then iterates on those."""
