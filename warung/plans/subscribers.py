"""Subscriber export: id validation, latest snapshot, cleansing and profiles.

The cleansing job runs, in order: id check, latest row per id, drop unlabelled
rows, constant fill of tenure, median fill of charges, IQR capping, and value
standardization.  Medians are fitted on the surviving rows and fences on the
imputed values, so the deduplicated table is checkpointed once into the shared
work folder and every statistic reads that instead of replaying the shuffle.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warung.operators import cleanse, profile
from warung.session import ensure_checkpoint_dir, run_dir
from warung.sources.files import write_table
from warung.sources.schemas import SUBSCRIBER_CATEGORIES, SUBSCRIBER_NUMERIC
from warung.sources.tables import read_table, table_version

ID_PATTERN = r"45[0-9]{9}"
TENURE_FILL = 11
# Local spellings of the export and their standard values.
STANDARD_VALUES = {"Wanita": "Female", "Laki-Laki": "Male", "Churn": "Yes", "Iya": "Yes"}


def id_is_valid(full_match: bool = False) -> F.Column:
    return cleanse.valid_id("customerID", ID_PATTERN, full_match)


def id_quarantine(raw: DataFrame) -> DataFrame:
    """Invalid ids with their row count and number of distinct periods."""
    return (raw.filter(~id_is_valid()).groupBy("customerID")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("UpdatedAt").alias("periods")))


def latest_snapshot(raw: DataFrame) -> DataFrame:
    """The latest-period row of every id (valid or not)."""
    return cleanse.latest_per_key(raw, ["customerID"], "UpdatedAt")


@dataclass(frozen=True)
class Cleansing:
    """Fill values and outlier fences found in labelled rows, to cleanse any rows alike."""

    fills: dict[str, float | None]
    fences: dict[str, list[float | None]]

    def apply(self, rows: DataFrame) -> DataFrame:
        """``rows`` without missing numbers, with outliers capped and local spellings replaced."""
        capped = cleanse.cap_outliers(cleanse.fill_with(rows, self.fills), self.fences)
        return cleanse.standardize_values(capped, STANDARD_VALUES)

    def save(self, spark: SparkSession, path: str) -> str:
        """Write the values as one JSON line to a new folder."""
        return write_table(spark.createDataFrame([(json.dumps(asdict(self)),)], "cleansing string").coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Cleansing:
        return cls(**json.loads(spark.read.parquet(path).first()[0]))


def fit_cleansing(labelled: DataFrame, exact: bool = True) -> Cleansing:
    """Medians of the charges, then fences of the filled numbers; tenure has a fixed fill value."""
    charges = ["MonthlyCharges", "TotalCharges"]
    fills = {"tenure": TENURE_FILL, **cleanse.medians(labelled, charges, exact=exact)}
    fences = cleanse.iqr_fences(cleanse.fill_with(labelled, fills), SUBSCRIBER_NUMERIC, exact=exact)
    return Cleansing(fills, {c: list(values) for c, values in fences.items()})


def cleanse_subscribers(raw: DataFrame, exact: bool = True, checkpoint: bool = True) -> DataFrame:
    """The seven cleansing steps; see the module docstring."""
    labelled = latest_snapshot(raw.filter(id_is_valid())).filter(F.col("Churn").isNotNull())
    if checkpoint:
        ensure_checkpoint_dir(labelled.sparkSession)
        labelled = labelled.checkpoint(eager=True)
    return fit_cleansing(labelled, exact).apply(labelled)


def cleansing_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Read the export and write the clean table, the rows set aside, and what was fitted.

    Latest rows without a label, and those with an invalid id, are set aside as they are.
    """
    raw = read_table(spark, base, "subscribers_raw")
    paths = {name: f"{out}/{name}" for name in ("clean", "invalid_ids", "unlabelled", "cleansing")}
    write_table(raw.filter(~id_is_valid()), paths["invalid_ids"])
    ensure_checkpoint_dir(spark)
    # Both parts come from one choice of latest rows, so no id can be in both.
    latest = latest_snapshot(raw.filter(id_is_valid())).checkpoint(eager=True)
    labelled = latest.filter(F.col("Churn").isNotNull())
    write_table(latest.filter(F.col("Churn").isNull()), paths["unlabelled"])
    fitted = fit_cleansing(labelled)
    fitted.save(spark, paths["cleansing"])
    write_table(fitted.apply(labelled), paths["clean"])
    return paths


_outputs: dict[tuple[str, str], dict[str, str]] = {}


def job_outputs(spark: SparkSession, base: str) -> dict[str, str]:
    """Where the cleansing job wrote its tables for ``base``; it runs once per application."""
    key = (spark.sparkContext.applicationId, table_version(read_table(spark, base, "subscribers_raw")))
    if key not in _outputs:
        _outputs[key] = cleansing_job(spark, base, run_dir(spark, "subscriber_cleansing"))
    return _outputs[key]


def clean_table_path(spark: SparkSession, base: str) -> str:
    return job_outputs(spark, base)["clean"]


def clean_table(spark: SparkSession, base: str) -> DataFrame:
    """The clean table, read back from the cleansing job's output."""
    return spark.read.parquet(clean_table_path(spark, base))


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "subscribers_raw")


def run_cleansing(spark: SparkSession, base: str) -> DataFrame:
    return clean_table(spark, base)


def run_id_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return id_quarantine(_raw(spark, base))


def run_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return latest_snapshot(_raw(spark, base))


def run_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile.null_profile(_raw(spark, base))


def run_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_numeric(_raw(spark, base), SUBSCRIBER_NUMERIC, exact=True)


def run_describe_approx(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_numeric(_raw(spark, base), SUBSCRIBER_NUMERIC, exact=False)


def run_box_stats(spark: SparkSession, base: str) -> DataFrame:
    return profile.box_stats(_raw(spark, base), SUBSCRIBER_NUMERIC)


def run_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return profile.value_counts(_raw(spark, base), SUBSCRIBER_CATEGORIES + ["Churn"])


def run_clean_describe(spark: SparkSession, base: str) -> DataFrame:
    return profile.describe_numeric(clean_table(spark, base), SUBSCRIBER_NUMERIC, exact=True)


_VALID = "regexp_matches(customerID, '^45[0-9]{9}')"
_COLS = ("UpdatedAt, customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService, MultipleLines, "
         "InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, "
         "StreamingMovies, Contract, PaperlessBilling, PaymentMethod, MonthlyCharges, TotalCharges, Churn")

ID_QUARANTINE_SQL = f"""
SELECT customerID, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT UpdatedAt) AS BIGINT) AS periods
FROM subscribers_raw WHERE NOT {_VALID}
GROUP BY customerID
"""


def _describe_sql(table: str) -> str:
    parts = []
    for c in SUBSCRIBER_NUMERIC:
        parts.append(f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS std, min({c}) AS min, quantile_cont({c}, 0.25) AS q25,
       quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS max FROM {table}""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_SQL = _describe_sql("subscribers_raw")

BOX_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  WITH q AS (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM subscribers_raw),
  f AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
  SELECT '{c}' AS column_name, q1, q3, iqr, lf AS lower_fence, uf AS upper_fence,
         (SELECT min({c}) FROM subscribers_raw WHERE {c} >= lf) AS lower_whisker,
         (SELECT max({c}) FROM subscribers_raw WHERE {c} <= uf) AS upper_whisker,
         (SELECT CAST(count(*) AS BIGINT) FROM subscribers_raw WHERE {c} < lf OR {c} > uf) AS outliers
  FROM f)""" for c in SUBSCRIBER_NUMERIC)

VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM subscribers_raw WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in SUBSCRIBER_CATEGORIES + ["Churn"])

NULL_PROFILE_SQL = "SELECT column_name, null_count, null_count > 0 AS has_nulls FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT {i} AS pos, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in SUBSCRIBER_NUMERIC else "") + f") AS BIGINT) AS null_count FROM subscribers_raw"
    for i, c in enumerate(_COLS.split(", "))) + "\n) ORDER BY null_count DESC, pos"

_STRING_COLS = [c for c in _COLS.split(", ") if c not in SUBSCRIBER_NUMERIC + ["UpdatedAt"]]


def _std(c: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in STANDARD_VALUES.items())
    return f"CASE {c} {cases} ELSE {c} END AS {c}"


def _cap(c: str) -> str:
    lo, hi = f"({c}_q1 - 1.5 * ({c}_q3 - {c}_q1))", f"({c}_q3 + 1.5 * ({c}_q3 - {c}_q1))"
    return f"CASE WHEN {c} > {hi} THEN {hi} WHEN {c} < {lo} THEN {lo} ELSE {c} END AS {c}"


_QCOLS = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in SUBSCRIBER_NUMERIC)
_QNAMES = ", ".join(f"{c}_q1, {c}_q3" for c in SUBSCRIBER_NUMERIC)

LATEST_SNAPSHOT_SQL = """
SELECT * FROM subscribers_raw
QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY UpdatedAt DESC) = 1
"""

# The cleansing steps as a CTE named ``clean`` (valid when no id has differing rows
# tied on its latest period, where the choice of row is open).
CLEAN_CTE = f"""
valid AS (SELECT * FROM subscribers_raw WHERE {_VALID}),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY UpdatedAt DESC) = 1),
labelled AS (SELECT * REPLACE (coalesce(tenure, {TENURE_FILL}) AS tenure) FROM latest WHERE Churn IS NOT NULL),
med AS (SELECT quantile_cont(MonthlyCharges, 0.5) AS med_m, quantile_cont(TotalCharges, 0.5) AS med_t FROM labelled),
imputed AS (SELECT * EXCLUDE (med_m, med_t) REPLACE (coalesce(MonthlyCharges, med_m) AS MonthlyCharges,
                                                     coalesce(TotalCharges, med_t) AS TotalCharges)
            FROM labelled, med),
quart AS (SELECT {_QCOLS} FROM imputed),
capped AS (SELECT * EXCLUDE ({_QNAMES}) REPLACE ({", ".join(_cap(c) for c in SUBSCRIBER_NUMERIC)})
           FROM imputed, quart),
clean AS (SELECT UpdatedAt, {", ".join(_std(c) if c in _STRING_COLS else c for c in _COLS.split(", ") if c != "UpdatedAt")}
          FROM capped)"""

CLEANSING_SQL = f"WITH {CLEAN_CTE}\nSELECT {_COLS} FROM clean"

CLEAN_DESCRIBE_SQL = f"WITH {CLEAN_CTE}\n" + _describe_sql("clean")


def cleansing_counts(raw: DataFrame) -> DataFrame:
    """Rows and unique ids left after each filtering step of the cleansing job."""
    valid = raw.filter(id_is_valid())
    latest = latest_snapshot(valid)
    steps = [("loaded", raw), ("valid_id", valid), ("latest", latest), ("labelled", latest.filter(F.col("Churn").isNotNull()))]
    counts = [rows.agg(F.lit(i).alias("step"), F.lit(name).alias("stage"), F.count(F.lit(1)).alias("rows"),
                       F.count_distinct("customerID").alias("unique_ids")) for i, (name, rows) in enumerate(steps, 1)]
    return counts[0].union(counts[1]).union(counts[2]).union(counts[3]).orderBy("step")


def run_cleansing_counts(spark: SparkSession, base: str) -> DataFrame:
    return cleansing_counts(_raw(spark, base))


CLEANSING_COUNTS_SQL = f"""
WITH latest AS (SELECT * FROM subscribers_raw WHERE {_VALID}
                QUALIFY row_number() OVER (PARTITION BY customerID ORDER BY UpdatedAt DESC) = 1)
SELECT 1, 'loaded', count(*), count(DISTINCT customerID) FROM subscribers_raw
UNION ALL SELECT 2, 'valid_id', count(*), count(DISTINCT customerID) FROM subscribers_raw WHERE {_VALID}
UNION ALL SELECT 3, 'latest', count(*), count(DISTINCT customerID) FROM latest
UNION ALL SELECT 4, 'labelled', count(*), count(DISTINCT customerID) FROM latest WHERE Churn IS NOT NULL
ORDER BY 1
"""
