"""Per-series and market-wide price analytics over the raw table."""
