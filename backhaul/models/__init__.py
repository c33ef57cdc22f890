"""Return prediction models built on ``pyspark.ml``: encoding, estimators, training, persistence and explainability."""
