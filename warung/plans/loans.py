"""Loan applications: profiles, imputation values, encodings, split and credit models.

The credit job fits imputation values and string codes on the training part of
a reproducible hash split only, applies the same fitted values to the
validation part and to the unlabelled applications, fits a logistic and a
random-forest model, and writes the logistic predictions as a CSV submission.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from warung.functions.hashing import split_label
from warung.models import estimators, features
from warung.models.features import split_columns
from warung.models.metrics import accuracy_by
from warung.operators import cleanse, encode, profile
from warung.operators.quantiles import exact_quantiles
from warung.operators.ranks import positions, sums_before
from warung.session import run_dir
from warung.sources.files import scan_csv, write_csv
from warung.sources.schemas import LOAN_SCORE, LOAN_TRAIN
from warung.sources.tables import read_table, table_version

ID, LABEL = "SK_ID_CURR", "TARGET"
CATEGORY_COLUMNS = ["CODE_GENDER", "NAME_INCOME_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE"]
SPLIT_SEED, VALID_SIZE = 1, 0.3


def table_profile(train: DataFrame, score: DataFrame) -> DataFrame:
    return profile.table_profile(train, "loan_train").unionByName(profile.table_profile(score, "loan_score"))


def null_profile(train: DataFrame, score: DataFrame) -> DataFrame:
    def one(df: DataFrame, name: str) -> DataFrame:
        rows = df.count()
        return profile.null_counts(df).select(
            F.lit(name).alias("table_name"), "column_name", "null_count",
            F.try_divide("null_count", F.lit(rows)).alias("null_share"), (F.col("null_count") > 0).alias("has_nulls"),
            "position")
    return (one(train, "loan_train").unionByName(one(score, "loan_score"))
            .orderBy("table_name", F.col("null_count").desc(), "position").drop("position"))


def imputation_values(train: DataFrame, exact: bool = True) -> DataFrame:
    """``column_name, kind, median, mode`` for every feature column."""
    numeric, strings = split_columns(train, [ID, LABEL])
    med = cleanse.medians(train, numeric, exact=exact) if numeric else {}
    mod = cleanse.modes(train, strings)
    rows = []
    for f in train.schema.fields:
        if f.name in numeric:
            rows.append((f.name, "median", None if med[f.name] is None else float(med[f.name]), None))
        elif f.name in strings:
            rows.append((f.name, "mode", None, mod[f.name]))
    return train.sparkSession.createDataFrame(rows, "column_name string, kind string, median double, mode string")


def target_by_category(train: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    counts = profile.counts_by_class(train, cols, LABEL)
    w = Window.partitionBy("column_name", "value")
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def class_share(train: DataFrame) -> DataFrame:
    return profile.class_share(train, LABEL)


def rank_encoding(train: DataFrame) -> DataFrame:
    cols = [c for c in train.columns if c != ID]
    return encode.rank_encode_long(train, ID, cols)


def with_split(train: DataFrame, seed: int = SPLIT_SEED, size: float = VALID_SIZE) -> DataFrame:
    return train.withColumn("split", split_label(seed, F.col(ID), size, test="valid", train="train"))


def train_valid_split(train: DataFrame) -> DataFrame:
    return with_split(train).select(ID, "split", LABEL)


def fit_credit_models(train: DataFrame, rf_trees: int = 15, rf_features: str = "10", rf_seed: int = 2,
                      lr_iter: int = 3000) -> dict:
    """Fit imputation, codes and both models on the training part; return them with the split rows."""
    parts = with_split(train).withColumn("label", F.col(LABEL).cast("double"))
    fit_rows = parts.filter(F.col("split") == "train").persist()
    numeric, strings = split_columns(train, [ID, LABEL])
    fills = features.fit_fill_values(fit_rows, numeric, strings)
    n_train = fit_rows.count()
    filled = cleanse.fill_with(fit_rows, fills)
    prep = features.fit_shared_features(filled, numeric, strings)
    assembled = prep.transform(filled).select(ID, "label", "features").persist()
    lr = estimators.logistic(n_train, max_iter=lr_iter).fit(assembled)
    rf = estimators.random_forest(rf_trees, rf_features, max_depth=30, seed=rf_seed, max_bins=features.bins_needed(prep),
                                  node_memory_mb=estimators.node_memory_mb(train.sparkSession)).fit(
                                      features.training_sample(assembled, ID, "label"))
    assembled.unpersist()
    fit_rows.unpersist()
    return {"fills": fills, "logistic": features.with_estimator(prep, lr),
            "random_forest": features.with_estimator(prep, rf), "parts": parts}


_fitted_models: dict[tuple[str, str], dict] = {}


def fitted_models(spark: SparkSession, train_path: str) -> dict:
    """Credit models fitted once per application and training table."""
    train = spark.read.schema(LOAN_TRAIN).parquet(train_path)
    key = (spark.sparkContext.applicationId, table_version(train))
    if key not in _fitted_models:
        _fitted_models[key] = fit_credit_models(train)
    return _fitted_models[key]


def model_comparison(train: DataFrame, fitted: dict | None = None) -> DataFrame:
    fitted = fitted or fit_credit_models(train)
    scored = cleanse.fill_with(fitted["parts"], fitted["fills"])
    results = None
    for name in ("logistic", "random_forest"):
        pred = fitted[name].transform(scored).select("split", "label", "prediction", F.lit(name).alias("model"))
        results = pred if results is None else results.unionByName(pred)
    acc = accuracy_by(results, ["model", "split"])
    wide = acc.groupBy("model").pivot("split", ["train", "valid"]).agg(F.first("accuracy"))
    # One row per model: the ranking window is tiny by construction.
    w = Window.orderBy(F.col("valid").desc(), F.col("model").asc())
    return wide.select("model", F.col("train").alias("train_accuracy"), F.col("valid").alias("valid_accuracy"),
                       F.row_number().over(w).cast("int").alias("rank"))


def risk_deciles(train: DataFrame, fitted: dict | None = None) -> DataFrame:
    """Defaults per tenth of the validation part, riskiest first, and the area under the curve of each model.

    Positions are exact: applications with equal probability follow their id.  The area
    counts, for each default, the repaid applications with a lower probability, and half
    of those with an equal one, from counts per distinct probability.
    """
    fitted = fitted or fit_credit_models(train)
    valid = cleanse.fill_with(fitted["parts"].where("split = 'valid'"), fitted["fills"])
    scored = None
    for name in ("logistic", "random_forest"):
        own = fitted[name].transform(valid).select(F.lit(name).alias("model"), ID, F.col("label").cast("long").alias("bad"),
                                                   vector_to_array("probability")[1].alias("risk"))
        scored = own if scored is None else scored.unionByName(own)
    placed = positions(scored, ["model"], [F.col("risk").desc(), F.col(ID).asc()]).persist()
    sizes = placed.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.sum("bad").alias("all_bad"))
    deciles = (placed.join(F.broadcast(sizes), "model")
               .groupBy("model", F.expr("int(1 + 10 * (position - 1) div n)").alias("decile"))
               .agg(F.count(F.lit(1)).alias("rows"), F.sum("bad").alias("defaults"), F.first("all_bad").alias("all_bad")))
    levels = placed.groupBy("model", "risk").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
    levels = sums_before(levels, ["model"], [F.col("risk").asc()], lower=F.col("good"))
    won = F.sum((F.col("bad") * (2 * F.col("lower") + F.col("good"))).cast("decimal(38,0)"))
    auc = levels.groupBy("model").agg(F.try_divide(
        won.cast("double"), 2.0 * F.sum("bad") * F.sum("good")).alias("auc"))
    so_far = Window.partitionBy("model").orderBy("decile")
    return (deciles.join(F.broadcast(auc), "model")
            .select("model", "decile", "rows", "defaults",
                    F.try_divide(F.sum("defaults").over(so_far), F.col("all_bad")).alias("captured"), "auc"))


def _tenth(p: float, n: int) -> int:
    """Index of the smallest of ``n`` values that at least the share ``p``, in whole tenths, does not exceed."""
    return -(-round(10 * p) * n // 10) - 1


def feature_drift(train: DataFrame, score: DataFrame) -> DataFrame:
    """Population stability index of each feature between the two tables.

    Numbers fall into bins between the tenths of the training values, which are values of
    the table themselves; each text value is a bin, and so are missing values.  Both
    tables are counted in one pass, one row per feature, bin and task.
    """
    numeric, strings = split_columns(train, [ID, LABEL])
    edges = exact_quantiles(train, numeric, [k / 10 for k in range(1, 10)], position=_tenth) if numeric else {}

    def bin_of(c: str) -> F.Column:
        if c in strings:
            return F.concat(F.lit("="), F.col(c))
        value = F.col(c).cast("double")
        below = [F.when(value > e, 1).otherwise(0) for e in sorted({e for e in edges[c] if e is not None})]
        return F.when(value.isNotNull() & ~F.isnan(value), sum(below, F.lit(0)).cast("string"))

    columns = [*numeric, *strings]
    bins = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), bin_of(c).alias("bin")) for c in columns)))
    rows = train.select(F.lit(1).alias("t"), *columns).unionByName(score.select(F.lit(0).alias("t"), *columns))
    counts = rows.select("t", bins.alias("b")).groupBy("b.column_name", "b.bin").agg(
        F.sum("t").alias("t"), F.sum(1 - F.col("t")).alias("s"))
    totals = counts.groupBy("column_name").agg(F.sum("t").alias("all_t"), F.sum("s").alias("all_s"))
    share = lambda n, of: F.greatest(F.coalesce(F.try_divide(F.col(n), F.col(of)), F.lit(0.0)), F.lit(0.0001))
    t, s = share("t", "all_t"), share("s", "all_s")
    return counts.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(F.sum((s - t) * F.log(s / t)).alias("psi"))


def scoring_job(spark: SparkSession, train_path: str, score_path: str, out: str) -> str:
    """Read both application tables, fit on the training part, write ``SK_ID_CURR, TARGET`` CSV."""
    score = spark.read.schema(LOAN_SCORE).parquet(score_path)
    fitted = fitted_models(spark, train_path)
    pred = fitted["logistic"].transform(cleanse.fill_with(score, fitted["fills"]))
    return write_csv(pred.select(ID, F.col("prediction").cast("int").alias(LABEL)), out)


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "loan_train"), read_table(spark, base, "loan_score")


def run_table_profile(spark: SparkSession, base: str) -> DataFrame:
    return table_profile(*_tables(spark, base))


def run_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return null_profile(*_tables(spark, base))


def run_imputation_values(spark: SparkSession, base: str) -> DataFrame:
    return imputation_values(read_table(spark, base, "loan_train"), exact=True)


def run_imputation_values_approx(spark: SparkSession, base: str) -> DataFrame:
    return imputation_values(read_table(spark, base, "loan_train"), exact=False)


def run_target_by_category(spark: SparkSession, base: str) -> DataFrame:
    return target_by_category(read_table(spark, base, "loan_train"))


def run_class_share(spark: SparkSession, base: str) -> DataFrame:
    return class_share(read_table(spark, base, "loan_train"))


def run_rank_encoding(spark: SparkSession, base: str) -> DataFrame:
    return rank_encoding(read_table(spark, base, "loan_train"))


def run_train_valid_split(spark: SparkSession, base: str) -> DataFrame:
    return train_valid_split(read_table(spark, base, "loan_train"))


def run_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    train_path = f"{base}/loan_train.parquet"
    return model_comparison(read_table(spark, base, "loan_train"), fitted_models(spark, train_path))


def run_risk_deciles(spark: SparkSession, base: str) -> DataFrame:
    return risk_deciles(read_table(spark, base, "loan_train"), fitted_models(spark, f"{base}/loan_train.parquet"))


def run_feature_drift(spark: SparkSession, base: str) -> DataFrame:
    return feature_drift(*_tables(spark, base))


def run_scoring_submission(spark: SparkSession, base: str) -> DataFrame:
    out = scoring_job(spark, f"{base}/loan_train.parquet", f"{base}/loan_score.parquet",
                      run_dir(spark, "credit_scoring_submission"))
    return scan_csv(spark, out, schema="SK_ID_CURR long, TARGET int")


_SPLIT = ("CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 8)) AS BIGINT) % 10000 "
          "< 3000 THEN 'valid' ELSE 'train' END")

TRAIN_VALID_SPLIT_SQL = f"SELECT SK_ID_CURR, {_SPLIT} AS split, TARGET FROM loan_train"

CLASS_SHARE_SQL = """
SELECT TARGET, CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM loan_train GROUP BY TARGET
"""

TARGET_BY_CATEGORY_SQL = "SELECT column_name, value, TARGET, rows, rows / sum(rows) OVER (PARTITION BY column_name, value) AS share FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, TARGET, CAST(count(*) AS BIGINT) AS rows FROM loan_train "
    f"WHERE {c} IS NOT NULL GROUP BY {c}, TARGET" for c in CATEGORY_COLUMNS) + "\n)"


def _feature_columns() -> tuple[list[str], list[str]]:
    numeric = [f.name for f in LOAN_TRAIN.fields if f.name not in (ID, LABEL) and f.dataType.simpleString() != "string"]
    strings = [f.name for f in LOAN_TRAIN.fields if f.dataType.simpleString() == "string"]
    return numeric, strings


def _imputation_sql() -> str:
    numeric, strings = _feature_columns()
    parts = []
    for f in LOAN_TRAIN.fields:
        c = f.name
        if c in numeric:
            parts.append(f"SELECT '{c}' AS column_name, 'median' AS kind, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median, "
                         f"CAST(NULL AS VARCHAR) AS mode FROM loan_train")
        elif c in strings:
            parts.append(f"SELECT '{c}' AS column_name, 'mode' AS kind, CAST(NULL AS DOUBLE) AS median, "
                         f"(SELECT {c} FROM loan_train WHERE {c} IS NOT NULL GROUP BY {c} "
                         f"ORDER BY count(*) DESC, {c} COLLATE \"C\" LIMIT 1) AS mode")
    return "\nUNION ALL\n".join(parts)


IMPUTATION_VALUES_SQL = _imputation_sql()


def _rank_sql() -> str:
    parts = []
    for f in LOAN_TRAIN.fields:
        c = f.name
        if c == ID:
            continue
        order = f"{c} COLLATE \"C\"" if f.dataType.simpleString() == "string" else c
        parts.append(f"SELECT SK_ID_CURR, '{c}' AS column_name, CASE WHEN {c} IS NULL THEN NULL ELSE "
                     f"CAST(dense_rank() OVER (PARTITION BY {c} IS NULL ORDER BY {order}) - 1 AS INTEGER) END AS code "
                     f"FROM loan_train")
    return "\nUNION ALL\n".join(parts)


RANK_ENCODING_SQL = _rank_sql()


def _profile_sql() -> str:
    parts = []
    for table, schema in (("loan_train", LOAN_TRAIN), ("loan_score", LOAN_SCORE)):
        for i, f in enumerate(schema.fields):
            parts.append(f"SELECT '{table}' AS table_name, {i + 1} AS position, '{f.name}' AS column_name, "
                         f"'{f.dataType.simpleString()}' AS data_type, CAST(count({f.name}) AS BIGINT) AS non_null, "
                         f"CAST(count(*) AS BIGINT) AS rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()


def _null_sql() -> str:
    parts = []
    for table, schema in (("loan_train", LOAN_TRAIN), ("loan_score", LOAN_SCORE)):
        for i, f in enumerate(schema.fields):
            nan = f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else ""
            parts.append(f"SELECT '{table}' AS table_name, {i} AS pos, '{f.name}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {f.name} IS NULL{nan}) AS BIGINT) AS null_count, "
                         f"count(*) AS n FROM {table}")
    return ("SELECT table_name, column_name, null_count, null_count / n AS null_share, null_count > 0 AS has_nulls "
            "FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) ORDER BY table_name, null_count DESC, pos")


NULL_PROFILE_SQL = _null_sql()


def target_by_age(train: DataFrame, width: int = 10) -> DataFrame:
    """Applications and default rate per age band of ``width`` years; unknown ages form one row."""
    age = F.floor(-F.col("DAYS_BIRTH") / 365)
    return (train.groupBy((F.floor(age / width) * width).cast("int").alias("age_from"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("defaults"))
            .withColumn("default_rate", F.col("defaults") / F.col("rows")))


def run_target_by_age(spark: SparkSession, base: str) -> DataFrame:
    return target_by_age(read_table(spark, base, "loan_train"))


TARGET_BY_AGE_SQL = """
SELECT CAST(floor(floor(-DAYS_BIRTH / 365) / 10) * 10 AS INTEGER) AS age_from, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE TARGET = 1) AS BIGINT) AS defaults,
       count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate
FROM loan_train GROUP BY 1
"""
