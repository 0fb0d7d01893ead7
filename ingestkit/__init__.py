"""Spark-native user ingest and people summary jobs.

The package turns logged HTTP poll attempts into validated user rows with
serial ids, appends them to a users table, and computes people summaries that
are published as JSON.  Every operator is a function from DataFrame to
DataFrame (or a sink that writes one), so jobs compose lazily and Catalyst
plans each one end to end.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
