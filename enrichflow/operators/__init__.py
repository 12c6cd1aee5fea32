"""DataFrame operators: enrichment joins and lookups, routing, counters, deduplication, sketches."""
