"""Estimator settings that mirror common defaults of the usual single-machine tools.

Spark's logistic loss is averaged over rows while the usual ``C`` parameter
scales a summed loss, so an inverse strength ``C`` on ``n`` training rows is
``regParam = 1 / (C * n)`` on unstandardized coefficients.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier


def logistic(n_train: int, c: float = 1.0, max_iter: int = 100, features: str = "features",
             label: str = "label") -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                              regParam=1.0 / (c * max(n_train, 1)), elasticNetParam=0.0,
                              standardization=False, family="binomial")


def _heap_mb(spark) -> int:
    """Configured heap of a task-running JVM, in MB (the driver's in local mode)."""
    conf = spark.sparkContext.getConf()
    key = "spark.driver.memory" if spark.sparkContext.master.startswith("local") else "spark.executor.memory"
    text = (conf.get(key, "1g") or "1g").strip().lower()
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(float(text) / (1024 * 1024))


def node_memory_mb(spark) -> int:
    """Memory for tree-node statistics per pass: an eighth of the heap, 256 to 1024 MB."""
    return max(256, min(1024, _heap_mb(spark) // 8))


def random_forest(trees: int = 100, features_per_split: str = "sqrt", max_depth: int = 30,
                  seed: int | None = 0, max_bins: int = 64, features: str = "features",
                  label: str = "label", node_memory_mb: int = 256) -> RandomForestClassifier:
    """Deep forests: node ids are cached between levels (no re-walk of every tree per
    level), and with ``node_memory_mb`` above the default more nodes are split per
    data pass, which cuts passes for deep trees; size it from the heap with
    ``node_memory_mb(spark)``."""
    kwargs = {} if seed is None else {"seed": seed}
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees,
                                  featureSubsetStrategy=features_per_split, maxDepth=max_depth,
                                  maxBins=max_bins, cacheNodeIds=True, maxMemoryInMB=node_memory_mb,
                                  **kwargs)


def boosted_trees(rounds: int = 100, max_depth: int = 3, step: float = 0.1, seed: int = 0,
                  max_bins: int = 64, features: str = "features", label: str = "label") -> GBTClassifier:
    return GBTClassifier(featuresCol=features, labelCol=label, maxIter=rounds, maxDepth=max_depth,
                         stepSize=step, seed=seed, maxBins=max_bins)
