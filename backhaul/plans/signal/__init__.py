"""The rule-based risk signal, labels derived from it, and score calibration."""
