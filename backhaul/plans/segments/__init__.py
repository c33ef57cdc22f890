"""Return rates by business segment."""
