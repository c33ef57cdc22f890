"""Customer history lookups, audits and lookback window analysis."""
