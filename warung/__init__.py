"""warung: PySpark analytics for everyday business data.

Retail and marketplace reports, customer cohort and churn analysis, contact
enrichment, subscriber cleansing and profiling, daily/weekly/cumulative case
series from landed JSON feeds, and classification pipelines for churn and
credit risk.  Every operator is a lazy ``DataFrame -> DataFrame`` function built
on Spark SQL and ``pyspark.ml``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "models"]
