"""Feature preparation, estimators and evaluation on ``pyspark.ml``."""
