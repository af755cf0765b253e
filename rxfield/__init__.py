"""Field-sales analytics on Spark: typed loading, integrity checks, enrichment, reports, statistics and a sale-amount forest."""
