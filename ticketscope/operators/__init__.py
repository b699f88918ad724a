"""DataFrame-to-DataFrame operators: enrichment, measures, quantiles, change feed, quality, models."""
