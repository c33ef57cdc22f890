"""Feature engineering: order-time features, point-in-time history and the feature set of each model version."""
