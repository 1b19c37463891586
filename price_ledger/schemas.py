"""Declared schemas of every stored table.

Inputs are always read with these schemas, never inferred: codes are strings
whose leading zeros matter, and timestamps are UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "boolean": BooleanType(),
}


def struct(columns: str) -> StructType:
    """Build a flat schema from ``"name type, name type"`` (scalar types only)."""
    fields = []
    for item in columns.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)

RESPONSES = struct(
    "response_id bigint, run_id string, feed string, city_code string, category_code string, "
    "url string, status int, body string, fetched_at timestamp"
)
FEEDS = struct(
    "feed string, country string, unit string, reference_currency string, source string, "
    "format string, value_selector string, date_selector string, date_format string, "
    "decimal_sep string, group_sep string, url string, active boolean"
)
RATE_HISTORY = struct(
    "value double, unit string, reference_currency string, country string, since date, "
    "until date, source string, updated_at timestamp, deleted_at timestamp"
)
PRICE_STAGE = struct(
    "country string, city_code string, city string, category_code string, category string, "
    "name string, price double"
)
PRICE_TABLE = struct(
    "country string, city_code string, city string, category_code string, category string, "
    "name string, price double, created_at timestamp, updated_at timestamp, deleted_at timestamp"
)
MANIFEST = struct(
    "run_id string, city_code string, n_rows bigint, path string, written_at timestamp"
)
SHIPMENT_EXTRACT = struct(
    "no string, country string, transfer_from_code string, transfer_to_code string, "
    "receipt_date date, shipment_date date, completely_received boolean, "
    "shortcut_dimension string, status string, shipping_advice string"
)
SHIPMENTS = StructType(
    SHIPMENT_EXTRACT.fields
    + struct("created_at timestamp, updated_at timestamp, deleted_at timestamp").fields
)
RATE_STAGE = struct(
    "source_date date, value double, unit string, reference_currency string, source string, "
    "country string"
)
RATE_OBS = struct(
    "response_id bigint, run_id string, feed string, fetched_at timestamp, source_date date, "
    "value double, unit string, reference_currency string, source string, country string"
)
REJECTS = struct(
    "response_id bigint, run_id string, feed string, city_code string, category_code string, "
    "stage string, reason string"
)

TABLES = {
    "responses": RESPONSES,
    "feeds": FEEDS,
    "fx_history": RATE_HISTORY,
    "price_live": PRICE_TABLE,
    "manifest": MANIFEST,
    "shipments": SHIPMENTS,
    "shipment_snapshot": SHIPMENT_EXTRACT,
}

SERIES = ["country", "unit", "reference_currency", "source"]
PAIR = ["country", "unit", "reference_currency"]
PRICE_KEY = ["country", "city_code", "category_code", "name"]
PAGE_KEY = ["run_id", "feed", "city_code", "category_code"]
