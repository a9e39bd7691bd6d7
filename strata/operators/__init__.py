"""DataFrame-to-DataFrame operators: cleaning, enrichment, upsert and reports."""
