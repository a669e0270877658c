"""Research-portfolio analytics on Spark.

Researchers, projects, funders, labs, equipment, publications, evaluations,
reports and scientific events, stored as Parquet and processed with Spark
DataFrames: analyses, dashboard datasets, data-quality checks, change-request
jobs (batch and streaming) and per-audience extracts.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
