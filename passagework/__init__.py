"""Document retrieval and grounded question answering on Apache Spark."""

__version__ = "0.1.0"
