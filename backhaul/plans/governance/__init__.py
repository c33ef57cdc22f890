"""Reports on which features each model version uses."""
