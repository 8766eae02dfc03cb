"""Declared schemas of the source tables and of the job's datasets.

Timestamps are naive UTC (``timestamp_ntz``). Sources are read with these
schemas; a column whose stored type differs fails the read.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """Schema from ``name TYPE, ...`` with the flat types above (usable
    before any session exists)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "location_sector": _schema("id BIGINT, code STRING, allowed INT"),
    "shop": _schema("id BIGINT, name STRING"),
    "shipping_item": _schema(
        "id BIGINT, uuid STRING, tracking_number STRING, designated_sector_id BIGINT, "
        "shipping_container_id BIGINT, order_id BIGINT, address_id BIGINT, pickup_batch_id BIGINT"
    ),
    "item_timetable": _schema(
        "shipping_item_id BIGINT, timestamp_created TIMESTAMP_NTZ, timestamp_boxassigned TIMESTAMP_NTZ, "
        "timestamp_outfordelivery TIMESTAMP_NTZ, timestamp_delivery_complete TIMESTAMP_NTZ, "
        "timestamp_delivery_incomplete TIMESTAMP_NTZ"
    ),
    "shipping_container": _schema("id BIGINT, user_id BIGINT, container_class STRING"),
    "shop_order": _schema("id BIGINT, shop_id BIGINT, metadata STRING"),
    "dispatch": _schema(
        "id BIGINT, schedule_id BIGINT, requested_date DATE, dispatch_status STRING, sector_list STRING"
    ),
    "dispatch_schedule": _schema("id BIGINT, rider_id BIGINT, bunny_color STRING"),
    "rider_account": _schema("id BIGINT, uuid STRING, is_active BOOLEAN, date_joined TIMESTAMP_NTZ"),
    "rider_profile": _schema("user_id BIGINT, fullname STRING"),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

TIMETABLE_TIMES: tuple[str, ...] = (
    "timestamp_created",
    "timestamp_boxassigned",
    "timestamp_outfordelivery",
    "timestamp_delivery_complete",
    "timestamp_delivery_incomplete",
)

TRAINING_SHIFTS = _schema(
    "date DATE, area STRING, user_id BIGINT, color STRING, day STRING, deliveries BIGINT, "
    "deliveries_time BIGINT, time_per_delivery DOUBLE"
)
AVAILABILITY_SHIFTS = _schema(
    "date DATE, available_delivery_time BIGINT, area STRING, day STRING, user_id BIGINT, deliveries BIGINT"
)
ROSTER = _schema("date DATE, type STRING, code STRING, dispatch_status STRING, fullname STRING, area STRING")
BACKLOG = _schema("uuid STRING, area STRING, day STRING")
TRAINING_SET = _schema("date DATE, area STRING, day STRING, deliveries BIGINT, deliveries_time BIGINT")
AVAILABILITY_PROFILE = _schema("area STRING, day STRING, available_delivery_time DOUBLE")
PREDICTIONS = _schema(
    "area STRING, day STRING, deliveries BIGINT, predicted_deliveries_time DOUBLE, "
    "predicted_time_per_delivery DOUBLE"
)
REPORT = _schema(
    "area STRING, day STRING, deliveries BIGINT, predicted_time_per_delivery DOUBLE, "
    "available_delivery_time DOUBLE, max_shipping BIGINT"
)
# Published header: the spreadsheet spelling that report consumers expect.
PUBLISHED_REPORT = _schema(
    "Area STRING, day STRING, deliveries BIGINT, predicted_time_per_delivery DOUBLE, "
    "available_delivery_time BIGINT, MAX_shipping BIGINT"
)
