"""Loading, joining, merging and exporting the shop's tables."""
