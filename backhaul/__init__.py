"""Order-history analytics and return-risk modelling on Apache Spark."""

__version__ = "0.1.0"
