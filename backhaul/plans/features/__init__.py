"""Jobs that build the feature table for each model version."""
