"""Splitting, rebalancing and encoding training data."""
