"""DataFrame-to-DataFrame steps: enrichment, reports, statistics, checks, dense keys, features and the forest."""
