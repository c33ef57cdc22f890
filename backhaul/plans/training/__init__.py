"""Training, comparing, explaining and applying return models."""
