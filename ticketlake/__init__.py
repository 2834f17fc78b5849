"""ticketlake: complaint-ticket analytics on Apache Spark.

Bronze, silver and gold tables for customer complaint tickets and an
employee directory, plus data-quality rules, directory and hierarchy
checks, run-history reports and Structured Streaming ingest. Every
operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans it and the work runs on the cluster.
"""

__version__ = "0.1.0"
