"""Declared schemas and parsing of the landed case-feed documents.

Bodies are JSON text.  Each is parsed as a whole first; then the fields that the
reports use are read one by one.  A field of an unexpected type reads as null and
leaves the rest of its document alone.  Only a body that is not one JSON object, and a
region document without its list of days, cannot be used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

DAILY_RECORD = T.StructType([
    T.StructField("tanggal", T.LongType()),
    T.StructField("KASUS", T.LongType()),
    T.StructField("MENINGGAL", T.LongType()),
    T.StructField("SEMBUH", T.LongType()),
])

REGION_BODY = T.StructType([
    T.StructField("last_date", T.StringType()),
    T.StructField("kasus_total", T.LongType()),
    T.StructField("kasus_tanpa_tgl", T.LongType()),
    T.StructField("meninggal_persen", T.DoubleType()),
    T.StructField("sembuh_persen", T.DoubleType()),
    T.StructField("list_perkembangan", T.ArrayType(DAILY_RECORD)),
    T.StructField(CORRUPT, T.StringType()),
])


def parsed_body() -> F.Column:
    """``body`` as the first element of a list; null unless the whole text is one JSON value.

    The second element tells a whole body from one with more text behind it, which the
    parser would pass over.  A repeated key does not spoil a document; its last value counts.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(", 0]")))
    whole = F.try_variant_get(listed, "$[1]", "int") == 0
    return F.when(whole & F.rtrim(F.translate("body", "\t\r\n", "   ")).endswith("}"), listed)


def _field(value: F.Column, path: str, kind: str) -> F.Column:
    """One field of a parsed body; null where it is missing or of another type."""
    return F.try_variant_get(value, path, kind)


def is_object() -> F.Column:
    """Whether the body as a whole is one JSON object."""
    return F.json_object_keys("body").isNotNull() & parsed_body().isNotNull()


def national_fields() -> dict[str, F.Column]:
    """The fields of a national document in ``body`` that reports use."""
    body = parsed_body()
    field = lambda path, kind: _field(body, f"$[0].update.{path}", kind)
    return {
        "tanggal": F.try_to_date(field("penambahan.tanggal", "string"), "yyyy-MM-dd"),
        "jumlah_sembuh": field("penambahan.jumlah_sembuh", "bigint"),
        "jumlah_meninggal": field("penambahan.jumlah_meninggal", "bigint"),
        "total_positif": field("total.jumlah_positif", "bigint"),
        "total_meninggal": field("total.jumlah_meninggal", "bigint"),
    }


def document_fields() -> dict[str, F.Column]:
    """What any document in ``body`` says of itself at its top level."""
    body = parsed_body()
    return {
        "last_date": F.try_to_date(_field(body, "$[0].last_date", "string"), "yyyy-MM-dd"),
        "wilayah": _field(body, "$[0].wilayah", "string"),
        "kasus_total": _field(body, "$[0].kasus_total", "bigint"),
        "records": F.size(_field(body, "$[0].list_perkembangan", "array<variant>")).cast("long"),
    }


def region_doc() -> F.Column:
    """The region document in ``body`` as a struct of the fields that reports use."""
    body = parsed_body()
    days = F.transform(_field(body, "$[0].list_perkembangan", "array<variant>"), lambda day: F.struct(
        *(_field(day, f"$.{f.name}", "bigint").alias(f.name) for f in DAILY_RECORD.fields)))
    return F.struct(*(_field(body, f"$[0].{f.name}", f.dataType.simpleString()).alias(f.name) for f in REGION_BODY.fields
                      if f.name not in ("list_perkembangan", CORRUPT)), days.alias("list_perkembangan"))


def unusable() -> F.Column:
    """Why a document of either kind cannot be used; null for good ones."""
    days = _field(parsed_body(), "$[0].list_perkembangan", "array<variant>")
    return (F.when(~is_object(), F.lit("body is not a JSON object"))
            .when((F.col("kind") == "region") & days.isNull(), F.lit("no list_perkembangan array")))


def with_region_doc(feed: DataFrame) -> DataFrame:
    """Region rows with the parsed document in ``doc`` and a ``reason`` when unusable."""
    return feed.filter(F.col("kind") == "region").withColumn("doc", region_doc()).withColumn("reason", unusable())
