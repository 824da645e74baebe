"""Vehicle count aggregations, audits and incremental loading for unpacked counter records."""
