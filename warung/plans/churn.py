"""Churn analysis and models over the clean subscriber table.

The clean table comes from the subscriber cleansing job.  Models use every
column except the id and period as features, strings coded in sorted order,
and the label ``Churn`` (Yes 1, No 0).  The train/test assignment is a hash of
the id, so it does not depend on partitioning.  The split is checkpointed
before fitting; the three models are fitted once, one at a time (the forest a few
trees at a time), and their predictions are written to the shared work folder (one part per model); every
metric is an aggregate over that table.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warung.functions.hashing import split_label
from warung.models import estimators, features
from warung.models.forests import forest_predictions
from warung.models.metrics import accuracy_by, class_report, confusion, report_averages
from warung.operators import encode, profile
from warung.operators.ranks import positions
from warung.plans import subscribers
from warung.session import ensure_checkpoint_dir, run_dir
from warung.sources.files import write_table
from warung.sources.tables import read_table, table_version

ID, LABEL = "customerID", "Churn"
SPLIT_SEED, TEST_SIZE = 42, 0.3
HIST_COLUMNS = ["MonthlyCharges", "TotalCharges", "tenure"]
CATEGORY_COLUMNS = ["gender", "Partner", "SeniorCitizen", "PhoneService", "StreamingTV", "InternetService",
                    "PaperlessBilling"]
MODELS = ("logistic", "random_forest", "boosted_trees")

_fitted_runs: dict[tuple[str, str], dict] = {}


def clean_subscribers(spark: SparkSession, base: str) -> DataFrame:
    """The clean table, produced once per application and input folder."""
    return subscribers.clean_table(spark, base)


def with_split(clean: DataFrame) -> DataFrame:
    return clean.withColumn("split", split_label(SPLIT_SEED, F.col(ID), TEST_SIZE))


def class_share(clean: DataFrame) -> DataFrame:
    return profile.class_share(clean, LABEL)


def histograms(clean: DataFrame, bins: int = 20) -> DataFrame:
    return profile.histogram_by_class(clean, HIST_COLUMNS, LABEL, bins)


def category_counts(clean: DataFrame) -> DataFrame:
    return profile.counts_by_class(clean, CATEGORY_COLUMNS, LABEL)


def label_encoding(clean: DataFrame) -> DataFrame:
    table = clean.drop(ID)
    strings = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string"]
    return encode.value_codes(table, strings)


def train_test_split(clean: DataFrame) -> DataFrame:
    return with_split(clean).select(ID, "split")


def split_balance(clean: DataFrame) -> DataFrame:
    counts = with_split(clean).groupBy("split", LABEL).agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("split")))


def model_frame(clean: DataFrame) -> DataFrame:
    return (with_split(clean).drop("UpdatedAt")
            .withColumn("label", F.when(F.col(LABEL) == "Yes", 1.0).otherwise(0.0)))


def fit_models(clean: DataFrame, out: str, rf_trees: int = 100, rf_depth: int = 30,
               gbt_rounds: int = 100) -> dict:
    """Fit the three models on the persisted training split; write predictions and the logistic model."""
    spark = clean.sparkSession
    ensure_checkpoint_dir(spark)
    frame = model_frame(clean).checkpoint(eager=True)
    numeric, strings = features.split_columns(frame, [ID, LABEL, "label", "split"])
    train = frame.filter(F.col("split") == "train")
    n_train = train.count()
    # Codes come from the whole clean table, as in the label encoding, so a rare value does not shift them.
    prep = features.fit_shared_features(frame, numeric, strings)
    bins = features.bins_needed(prep)
    assembled = prep.transform(frame).select("split", ID, "label", "features").persist()
    fit_rows = assembled.filter(F.col("split") == "train")
    paths = {"predictions": f"{out}/predictions", "logistic_model": f"{out}/logistic_model"}
    tree_rows = features.training_sample(fit_rows, ID, "label")
    keys = ["split", ID, "label"]
    # Fit, score and write one model at a time, so only one is held.
    fitted = estimators.logistic(n_train, max_iter=100).fit(fit_rows)
    write_table(fitted.transform(assembled).select(*keys, "prediction"), f"{paths['predictions']}/model=logistic")
    features.with_estimator(prep, fitted).write().save(paths["logistic_model"])
    scored = forest_predictions(assembled, tree_rows, keys, f"{out}/forest_votes", rf_trees, SPLIT_SEED, features_per_split="sqrt",
                                max_depth=rf_depth, max_bins=bins, node_memory_mb=estimators.node_memory_mb(spark))
    write_table(scored, f"{paths['predictions']}/model=random_forest")
    fitted = estimators.boosted_trees(gbt_rounds, 3, 0.1, seed=SPLIT_SEED, max_bins=bins).fit(tree_rows)
    write_table(fitted.transform(assembled).select(*keys, "prediction"), f"{paths['predictions']}/model=boosted_trees")
    assembled.unpersist()
    return paths


def fitted_run(spark: SparkSession, base: str) -> dict:
    key = (spark.sparkContext.applicationId, table_version(read_table(spark, base, "subscribers_raw")))
    if key not in _fitted_runs:
        out = run_dir(spark, "subscriber_churn_training")
        paths = fit_models(clean_subscribers(spark, base), out)
        write_table(training_metrics(spark.read.parquet(paths["predictions"])), f"{out}/metrics")
        paths["metrics"] = f"{out}/metrics"
        _fitted_runs[key] = paths
    return _fitted_runs[key]


def confusion_matrices(preds: DataFrame) -> DataFrame:
    return confusion(preds, by=["model", "split"])


def training_metrics(preds: DataFrame) -> DataFrame:
    return class_report(confusion_matrices(preds), ["model", "split"])


def model_comparison(preds: DataFrame) -> DataFrame:
    acc = accuracy_by(preds, ["model", "split"])
    wide = acc.groupBy("model").pivot("split", ["train", "test"]).agg(F.first("accuracy"))
    gap = F.col("train") - F.col("test")
    # One row per model: the ranking window is tiny by construction.
    w = Window.orderBy(F.col("test").desc(), gap.asc(), F.col("model").asc())
    return wide.select("model", F.col("train").alias("train_accuracy"), F.col("test").alias("test_accuracy"),
                       gap.alias("gap"), F.row_number().over(w).cast("int").alias("rank"))


def save_and_score(spark: SparkSession, base: str) -> DataFrame:
    """Reload the saved logistic pipeline in a new session and score every clean row."""
    paths = fitted_run(spark, base)
    fresh = spark.newSession()
    model = PipelineModel.load(paths["logistic_model"])
    clean = fresh.read.parquet(subscribers.clean_table_path(spark, base))
    scored = model.transform(clean.drop("UpdatedAt")).select(ID, F.col("prediction").cast("int").alias("prediction"))
    out = run_dir(spark, "churn_scores")
    write_table(scored, out)
    return spark.read.parquet(out)


def watchlist(unlabelled: DataFrame, cleansing: subscribers.Cleansing, model: PipelineModel) -> DataFrame:
    """Subscribers whose churn is unknown, by modelled risk, ties by id; nothing is learnt from these rows."""
    scored = model.transform(cleansing.apply(unlabelled).drop("UpdatedAt", LABEL)).select(
        ID, vector_to_array("probability")[1].alias("churn_probability"))
    ranked = positions(scored, [], [F.col("churn_probability").desc(), F.col(ID).asc()], "rank")
    return ranked.select(ID, "churn_probability", (F.col("churn_probability") > 0.5).cast("int").alias("prediction"),
                         F.col("rank").cast("int"))


def watchlist_job(spark: SparkSession, base: str, out: str) -> str:
    """Score the unlabelled subscribers with the saved cleansing values and model, and write the ranked list."""
    saved = subscribers.job_outputs(spark, base)
    ranked = watchlist(spark.read.parquet(saved["unlabelled"]), subscribers.Cleansing.load(spark, saved["cleansing"]),
                       PipelineModel.load(fitted_run(spark, base)["logistic_model"]))
    return write_table(ranked, out)


def run_watchlist(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(watchlist_job(spark, base, run_dir(spark, "subscriber_churn_watchlist")))


def run_class_share(spark: SparkSession, base: str) -> DataFrame:
    return class_share(clean_subscribers(spark, base))


def run_histograms(spark: SparkSession, base: str) -> DataFrame:
    return histograms(clean_subscribers(spark, base))


def run_category_counts(spark: SparkSession, base: str) -> DataFrame:
    return category_counts(clean_subscribers(spark, base))


def run_label_encoding(spark: SparkSession, base: str) -> DataFrame:
    return label_encoding(clean_subscribers(spark, base))


def run_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return train_test_split(clean_subscribers(spark, base))


def run_split_balance(spark: SparkSession, base: str) -> DataFrame:
    return split_balance(clean_subscribers(spark, base))


def run_training(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(fitted_run(spark, base)["metrics"])


def run_report_averages(spark: SparkSession, base: str) -> DataFrame:
    return report_averages(run_training(spark, base), ["model", "split"])


def run_confusion_matrices(spark: SparkSession, base: str) -> DataFrame:
    return confusion_matrices(spark.read.parquet(fitted_run(spark, base)["predictions"]))


def run_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return model_comparison(spark.read.parquet(fitted_run(spark, base)["predictions"]))


def run_save_and_score(spark: SparkSession, base: str) -> DataFrame:
    return save_and_score(spark, base)


_CLEAN = subscribers.CLEAN_CTE
_SPLIT = ("CASE WHEN CAST(('0x' || substr(md5('42:' || customerID), 1, 8)) AS BIGINT) % 10000 < 3000 "
          "THEN 'test' ELSE 'train' END")

CLASS_SHARE_SQL = f"""WITH {_CLEAN}
SELECT Churn, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share FROM clean GROUP BY Churn
"""

TRAIN_TEST_SPLIT_SQL = f"WITH {_CLEAN}\nSELECT customerID, {_SPLIT} AS split FROM clean"

SPLIT_BALANCE_SQL = f"""WITH {_CLEAN}, s AS (SELECT {_SPLIT} AS split, Churn FROM clean)
SELECT split, Churn, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM s GROUP BY split, Churn
"""

CATEGORY_COUNTS_SQL = f"WITH {_CLEAN}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, Churn, CAST(count(*) AS BIGINT) AS rows FROM clean "
    f"WHERE {c} IS NOT NULL GROUP BY {c}, Churn" for c in CATEGORY_COLUMNS)

LABEL_ENCODING_SQL = f"WITH {_CLEAN}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, v AS value, CAST(row_number() OVER (ORDER BY v COLLATE \"C\") - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} AS v FROM clean WHERE {c} IS NOT NULL)"
    for c in ["gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService", "MultipleLines", "InternetService",
              "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies",
              "Contract", "PaperlessBilling", "PaymentMethod", "Churn"])

HISTOGRAMS_SQL = f"""WITH {_CLEAN},
long AS (
  SELECT 'MonthlyCharges' AS column_name, Churn, MonthlyCharges AS v FROM clean
  UNION ALL SELECT 'TotalCharges', Churn, TotalCharges FROM clean
  UNION ALL SELECT 'tenure', Churn, tenure FROM clean
), vals AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
ranges AS (
  SELECT column_name, Churn,
         CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo0,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi0
  FROM vals GROUP BY 1, 2
), r AS (SELECT *, (hi0 - lo0) / 20 AS width FROM ranges),
binned AS (
  SELECT v.column_name, v.Churn, least(CAST(floor((v.v - r.lo0) / r.width) AS INTEGER) + 1, 20) AS bin
  FROM vals v JOIN r ON v.column_name = r.column_name AND v.Churn = r.Churn
), counts AS (SELECT column_name, Churn, bin, count(*) AS rows FROM binned GROUP BY 1, 2, 3),
spine AS (SELECT r.*, CAST(unnest(range(1, 21)) AS INTEGER) AS bin FROM r)
SELECT s.column_name, s.Churn, s.bin, s.lo0 + (s.bin - 1) * s.width AS lo,
       CASE WHEN s.bin = 20 THEN s.hi0 ELSE s.lo0 + s.bin * s.width END AS hi,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM spine s LEFT JOIN counts c ON s.column_name = c.column_name AND s.Churn = c.Churn AND s.bin = c.bin
"""


# Tenure bands in months (label, lower, lower inclusive, upper), for churn by tenure.
TENURE_BANDS = [
    ("1. 0 - 12", 0, True, 12),
    ("2. >12 - 24", 12, False, 24),
    ("3. >24 - 48", 24, False, 48),
    ("4. >48 - 72", 48, False, 72),
]
TENURE_BAND_OTHER = "5. other"


def churn_by_tenure_band(clean: DataFrame) -> DataFrame:
    """Subscribers and churn share per tenure band of the clean table."""
    from warung.functions.bands import band
    grp = band(F.col("tenure"), TENURE_BANDS, TENURE_BAND_OTHER)
    return (clean.groupBy(grp.alias("tenure_band"))
            .agg(F.count(F.lit(1)).alias("subscribers"),
                 F.count_if(F.col(LABEL) == "Yes").alias("churned"))
            .withColumn("churn_share", F.col("churned") / F.col("subscribers")))


def run_churn_by_tenure_band(spark: SparkSession, base: str) -> DataFrame:
    return churn_by_tenure_band(clean_subscribers(spark, base))


CHURN_BY_TENURE_BAND_SQL = f"""WITH {_CLEAN},
b AS (SELECT CASE WHEN tenure >= 0 AND tenure <= 12 THEN '1. 0 - 12'
                  WHEN tenure > 12 AND tenure <= 24 THEN '2. >12 - 24'
                  WHEN tenure > 24 AND tenure <= 48 THEN '3. >24 - 48'
                  WHEN tenure > 48 AND tenure <= 72 THEN '4. >48 - 72'
                  ELSE '5. other' END AS tenure_band, Churn FROM clean)
SELECT tenure_band, CAST(count(*) AS BIGINT) AS subscribers,
       CAST(count(*) FILTER (WHERE Churn = 'Yes') AS BIGINT) AS churned,
       count(*) FILTER (WHERE Churn = 'Yes') / count(*) AS churn_share
FROM b GROUP BY tenure_band
"""
