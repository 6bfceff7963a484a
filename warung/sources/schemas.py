"""Declared schemas of the input tables, so no job depends on type inference."""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RETAIL_ORDERS = _schema(
    ("order_id", _L), ("order_status", _S), ("order_date", T.DateType()), ("customer", _S),
    ("sales", T.DecimalType(18, 2)), ("discount_value", T.DecimalType(18, 4)),
    ("product_sub_category", _S), ("product_category", _S),
)

MARKET_USERS = _schema(("user_id", _L), ("nama_user", _S), ("kodepos", _S))

MARKET_PRODUCTS = _schema(("product_id", _L), ("category", _S))

MARKET_ORDERS = _schema(
    ("order_id", _L), ("seller_id", _L), ("buyer_id", _L), ("kodepos", _S),
    ("total", T.DecimalType(18, 2)), ("created_at", _TS), ("paid_at", _TS), ("delivery_at", _TS),
)

MARKET_ORDER_DETAILS = _schema(
    ("order_id", _L), ("product_id", _L), ("quantity", _L), ("price", T.DecimalType(18, 2)),
)

PARTICIPANTS = _schema(
    ("participant_id", _L), ("first_name", _S), ("last_name", _S), ("address", _S),
    ("phone_number", _S), ("country", _S), ("institute", _S), ("birth_date", _S),
    ("register_time", _L),
)

SUBSCRIBER_CATEGORIES = [
    "gender", "SeniorCitizen", "Partner", "Dependents", "PhoneService", "MultipleLines",
    "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport",
    "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
]
SUBSCRIBER_NUMERIC = ["tenure", "MonthlyCharges", "TotalCharges"]

SUBSCRIBERS_RAW = _schema(
    ("UpdatedAt", _I), ("customerID", _S), ("gender", _S), ("SeniorCitizen", _S), ("Partner", _S),
    ("Dependents", _S), ("tenure", _D), ("PhoneService", _S), ("MultipleLines", _S),
    ("InternetService", _S), ("OnlineSecurity", _S), ("OnlineBackup", _S), ("DeviceProtection", _S),
    ("TechSupport", _S), ("StreamingTV", _S), ("StreamingMovies", _S), ("Contract", _S),
    ("PaperlessBilling", _S), ("PaymentMethod", _S), ("MonthlyCharges", _D), ("TotalCharges", _D),
    ("Churn", _S),
)

CUSTOMER_ACTIVITY = _schema(
    ("no", _L), ("Row_Num", _L), ("Customer_ID", _L), ("Product", _S), ("First_Transaction", _L),
    ("Last_Transaction", _L), ("Average_Transaction_Amount", _D), ("Count_Transaction", _L),
)

CASE_FEED = _schema(
    ("doc_id", _L), ("kind", _S), ("region", _S), ("fetched_at", _TS), ("body", _S),
)

_LOAN_FEATURES = [
    ("NAME_CONTRACT_TYPE", _S), ("CODE_GENDER", _S), ("FLAG_OWN_CAR", _S), ("FLAG_OWN_REALTY", _S),
    ("CNT_CHILDREN", _L), ("AMT_INCOME_TOTAL", _D), ("AMT_CREDIT", _D), ("AMT_ANNUITY", _D),
    ("AMT_GOODS_PRICE", _D), ("NAME_TYPE_SUITE", _S), ("NAME_INCOME_TYPE", _S),
    ("NAME_EDUCATION_TYPE", _S), ("NAME_FAMILY_STATUS", _S), ("NAME_HOUSING_TYPE", _S),
    ("DAYS_BIRTH", _L), ("DAYS_EMPLOYED", _L), ("OWN_CAR_AGE", _D), ("OCCUPATION_TYPE", _S),
    ("CNT_FAM_MEMBERS", _D), ("EXT_SOURCE_1", _D), ("EXT_SOURCE_2", _D), ("EXT_SOURCE_3", _D),
    ("REGION_RATING_CLIENT", _L),
]
LOAN_TRAIN = _schema(("SK_ID_CURR", _L), ("TARGET", _I), *_LOAN_FEATURES)
LOAN_SCORE = _schema(("SK_ID_CURR", _L), *_LOAN_FEATURES)

TABLES: dict[str, T.StructType] = {
    "retail_orders": RETAIL_ORDERS,
    "market_users": MARKET_USERS,
    "market_products": MARKET_PRODUCTS,
    "market_orders": MARKET_ORDERS,
    "market_order_details": MARKET_ORDER_DETAILS,
    "participants": PARTICIPANTS,
    "subscribers_raw": SUBSCRIBERS_RAW,
    "customer_activity": CUSTOMER_ACTIVITY,
    "case_feed": CASE_FEED,
    "loan_train": LOAN_TRAIN,
    "loan_score": LOAN_SCORE,
}
