"""Contact enrichment: postal code, city, profile link, clean phone, team name, email,
parsed birth date and registration time, added to every participant row.

All of it is one projection of native string, regex and date expressions: no
shuffle, no Python per row, and it runs inside whole-stage code generation.
Missing or empty inputs and non-matching patterns give NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from warung.functions.dates import from_epoch_seconds, parse_day_month_year
from warung.functions.text import first_char, regex_extract, word_count, word_initials
from warung.session import run_dir
from warung.sources.files import scan_csv_multiline, write_table
from warung.sources.schemas import PARTICIPANTS
from warung.sources.tables import read_table

PROFILE_PREFIX = "https://github.com/"
POSTAL_CODE = r"(\d+)$"
# A later line that starts with a word character and holds a comma; the text
# before its last comma is the city.
CITY = r"(?U)\n(\w.+),"
COUNTRY_CODE = "62"
ACADEMIC_MARKER = "Universitas"


def _text(c: str) -> F.Column:
    return F.nullif(F.col(c), F.lit(""))


def postal_code(address: F.Column) -> F.Column:
    return regex_extract(address, POSTAL_CODE)


def city(address: F.Column) -> F.Column:
    return regex_extract(address, CITY)


def profile_url(first: F.Column, last: F.Column) -> F.Column:
    return F.concat(F.lit(PROFILE_PREFIX), F.lower(first), F.lower(last))


def clean_phone(phone: F.Column, country_code: str = COUNTRY_CODE) -> F.Column:
    """Leading ``+<cc>`` or ``<cc>`` becomes 0, then parentheses, hyphens and white space go."""
    local = F.regexp_replace(phone, rf"^(\+{country_code}|{country_code})", "0")
    no_marks = F.regexp_replace(local, r"[()\-]", "")
    return F.nullif(F.regexp_replace(no_marks, r"(?U)\s+", ""), F.lit(""))


def team_name(first: F.Column, last: F.Column, country: F.Column, institute: F.Column) -> F.Column:
    return F.concat(first_char(first), first_char(last), F.lit("-"), country, F.lit("-"), word_initials(institute))


def email(first: F.Column, last: F.Column, country: F.Column, institute: F.Column) -> F.Column:
    code = F.when(word_count(country) > 1, F.lower(word_initials(country))).otherwise(
        F.lower(F.nullif(F.substring(country, 1, 3), F.lit(""))))
    domain = F.when(institute.contains(ACADEMIC_MARKER), F.concat(F.lit(".ac."), code)).otherwise(F.lit(".com"))
    return F.concat(F.lower(F.concat(first, last)), F.lit("@"), F.lower(word_initials(institute)), domain)


def enrich(people: DataFrame) -> DataFrame:
    first, last = _text("first_name"), _text("last_name")
    country, institute = _text("country"), _text("institute")
    return people.select(
        "participant_id", "first_name", "last_name", "address", "phone_number", "country", "institute",
        parse_day_month_year(F.col("birth_date")).alias("birth_date"),
        "register_time",
        postal_code(F.col("address")).alias("postal_code"),
        city(F.col("address")).alias("city"),
        profile_url(first, last).alias("github_profile"),
        clean_phone(F.col("phone_number")).alias("cleaned_phone_number"),
        team_name(first, last, country, institute).alias("team_name"),
        email(first, last, country, institute).alias("email"),
        from_epoch_seconds("register_time").alias("register_at"))


def enrichment_job_csv(spark: SparkSession, csv_path: str, out: str) -> str:
    """Read a multi-line contact CSV with the declared schema and write the enriched table."""
    return write_table(enrich(scan_csv_multiline(spark, csv_path, PARTICIPANTS)), out)


def run_enrichment(spark: SparkSession, base: str) -> DataFrame:
    out = write_table(enrich(read_table(spark, base, "participants")), run_dir(spark, "participants_enrichment"))
    return spark.read.parquet(out)


def _initials_sql(c: str) -> str:
    return f"nullif(array_to_string(list_transform(regexp_extract_all({c}, '(\\S+)'), lambda w: w[1]), ''), '')"


_FIRST = "nullif(first_name, '')"
_LAST = "nullif(last_name, '')"
_COUNTRY = "nullif(country, '')"
_INSTITUTE = "nullif(institute, '')"

ENRICHMENT_SQL = f"""
SELECT participant_id, first_name, last_name, address, phone_number, country, institute,
  try_strptime(birth_date, '%d %b %Y')::DATE AS birth_date,
  register_time,
  nullif(regexp_extract(address, '(\\d+)$', 1), '') AS postal_code,
  nullif(regexp_extract(address, '\\n([\\pL\\pN_][^\\n]+),', 1), '') AS city,
  'https://github.com/' || lower({_FIRST}) || lower({_LAST}) AS github_profile,
  nullif(regexp_replace(regexp_replace(regexp_replace(phone_number, '^(\\+62|62)', '0'), '[()\\-]', '', 'g'),
         '\\s+', '', 'g'), '') AS cleaned_phone_number,
  nullif(left({_FIRST}, 1), '') || nullif(left({_LAST}, 1), '') || '-' || {_COUNTRY} || '-' || {_initials_sql(_INSTITUTE)} AS team_name,
  lower({_FIRST} || {_LAST}) || '@' || lower({_initials_sql(_INSTITUTE)}) ||
    CASE WHEN contains({_INSTITUTE}, 'Universitas') THEN '.ac.' ||
      CASE WHEN len(regexp_extract_all({_COUNTRY}, '(\\S+)')) > 1 THEN lower({_initials_sql(_COUNTRY)})
           ELSE lower(nullif(left({_COUNTRY}, 3), '')) END
    WHEN {_INSTITUTE} IS NULL THEN NULL ELSE '.com' END AS email,
  make_timestamp(register_time * 1000000) AS register_at
FROM participants
"""
