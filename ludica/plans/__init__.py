"""Jobs: cleaning, enrichment, reports, profiling, sentiment, recommendations, lookups, nightly build."""
