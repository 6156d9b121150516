"""Explicit schemas for the lake's tables. Readers never use schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_MONEY = DoubleType()
_DATE = DateType()
# Timestamps are stored as UTC without a time zone, so results do not depend on the session time zone.
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The ten fields of an uploaded record, in CSV column order.
ORDER_RECORD = _schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    order_date=_TEXT,
    product_category=_TEXT,
    region=_TEXT,
    quantity=_INT,
    unit_price=_MONEY,
    order_status=_TEXT,
    last_updated_at=_TEXT,
    batch_id=_TEXT,
)
RECORD_FIELDS = tuple(ORDER_RECORD.names)

LANDING_ORDERS = StructType([*ORDER_RECORD, *_schema(source_file_path=_TEXT)])
INCOMING_ORDERS = StructType(
    [*_schema(upload_id=_LONG, uploaded_at=_TIME), *ORDER_RECORD]
)
LANDING_FILES = _schema(file_path=_TEXT, size_bytes=_LONG, uploaded_at=_TIME)
LANDING_LINES = _schema(file_path=_TEXT, line_no=_LONG, line_text=_TEXT)

SILVER = _schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    order_date=_DATE,
    product_category=_TEXT,
    region=_TEXT,
    quantity=_INT,
    unit_price=_MONEY,
    total_amount=_MONEY,
    order_status=_TEXT,
    last_updated_at=_TEXT,
    batch_id=_TEXT,
    source_file=_TEXT,
    etl_processed_at=_TIME,
)

QUARANTINE = StructType(
    [
        *_schema(file_name=_TEXT),
        *LANDING_ORDERS,
        *_schema(
            order_date_clean=_DATE,
            total_amount=_MONEY,
            etl_processed_at=_TIME,
            error_reason=_TEXT,
        ),
    ]
)

LEDGER = _schema(file_name=_TEXT, batch_id=_TEXT, processed_at=_TIME, status=_TEXT)
# Streaming loads tag their entries with a stream ID. Other writers omit the column, and other readers ignore it.
LEDGER_WITH_STREAM_ID = StructType([*LEDGER, *_schema(stream_id=_TEXT)])
REPLAYS = _schema(etl_processed_at=_TIME)

DAILY_SUMMARY = _schema(
    order_date=_DATE, total_orders=_LONG, total_quantity=_LONG, total_sales=_MONEY
)
REGION_SUMMARY = _schema(region=_TEXT, total_orders=_LONG, total_sales=_MONEY)
CATEGORY_SUMMARY = _schema(
    product_category=_TEXT, total_orders=_LONG, total_sales=_MONEY
)

# Gold summary schemas keyed by short name. The first column of each is its grouping key.
SUMMARIES = {
    "daily": DAILY_SUMMARY,
    "region": REGION_SUMMARY,
    "category": CATEGORY_SUMMARY,
}

CURRENT_ORDERS = _schema(
    order_id=_TEXT,
    updated_at=_TIME,
    order_status=_TEXT,
    customer_id=_TEXT,
    order_date=_DATE,
    product_category=_TEXT,
    region=_TEXT,
    quantity=_INT,
    unit_price=_MONEY,
    total_amount=_MONEY,
)

# Tables maintained by the streaming jobs.
DISTINCT_RECORDS = StructType([*LANDING_ORDERS, *_schema(micro_batch=_LONG)])
STATUS_CHANGES = _schema(
    order_id=_TEXT,
    order_status=_TEXT,
    updated_at=_TIME,
    record_count=_LONG,
    micro_batch=_LONG,
)
HOURLY_REJECTS = _schema(
    upload_hour=_TIME,
    total_rows=_LONG,
    rejected_rows=_LONG,
    reject_rate=DoubleType(),
    alert=BooleanType(),
)
HOURLY_UPDATES = _schema(
    window_start=_TIME,
    region=_TEXT,
    update_count=_LONG,
    cancelled_count=_LONG,
    total_sales=_MONEY,
)
