"""Declared schemas of the service's tables.

Every reader applies these types explicitly; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ID = T.LongType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)
_TEXT = T.StringType()

ORDERS = T.StructType(
    [
        T.StructField("order_id", _ID),
        T.StructField("user_id", _ID),
        T.StructField("restaurant_id", _ID),
        T.StructField("created_ts", _TS),
        T.StructField("assigned_ts", _TS),
        T.StructField("picked_up_ts", _TS),
        T.StructField("delivered_ts", _TS),
        T.StructField("canceled_ts", _TS),
        T.StructField("status", _TEXT),
        T.StructField("cancel_reason", _TEXT),
        T.StructField("total_amount", _MONEY),
        T.StructField("delivery_fee", _MONEY),
        T.StructField("promo_discount", _MONEY),
        T.StructField("updated_ts", _TS),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", _ID),
        T.StructField("signup_ts", _TS),
        T.StructField("city", _TEXT),
    ]
)

RESTAURANTS = T.StructType(
    [
        T.StructField("restaurant_id", _ID),
        T.StructField("city", _TEXT),
        T.StructField("category", _TEXT),
    ]
)

AB_ASSIGNMENTS = T.StructType(
    [
        T.StructField("user_id", _ID),
        T.StructField("ab_group", _TEXT),
        T.StructField("assigned_ts", _TS),
    ]
)

ORDER_EXPORTS = T.StructType(
    [
        T.StructField("export_file", _TEXT),
        T.StructField("line_no", _ID),
        T.StructField("exported_ts", _TS),
        T.StructField("line", _TEXT),
    ]
)

# Table name -> schema, for the four tables the service extracts as CSV.
SERVICE_TABLES = {
    "delivery_orders": ORDERS,
    "app_users": USERS,
    "restaurants": RESTAURANTS,
    "ab_assignments": AB_ASSIGNMENTS,
}

ORDER_COLUMNS = [f.name for f in ORDERS.fields]

# Order statuses that an export line may carry, exactly as written.
ORDER_STATUSES = ["delivered", "canceled", "created", "assigned", "picked_up"]
