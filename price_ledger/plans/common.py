"""Pieces shared by the end-to-end jobs: run selection, rejects, sync specs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from price_ledger.operators import prices as P
from price_ledger.operators.snapshot import SyncSpec
from price_ledger.sources import versions
from price_ledger.schemas import PRICE_KEY

RATE_RUN_PREFIX = "fx-"
DEFAULT_COUNTRY = "MEX"
# One reject per problem: the response, the step that set it aside, the
# element position (NULL for whole responses), a reason and the problem count.
REJECT_COLUMNS = P.REJECT_COLUMNS

# Prices: an entity is (country, city, category, product); a row vanishes when
# its label or price changed; only live Mexican rows may vanish.
PRICE_SPEC = SyncSpec(
    key=tuple(PRICE_KEY),
    compare=("city", "category", "price"),
    scope={"country": DEFAULT_COUNTRY},
)

# Shipments: a document is (no, country); NULL compares as '' (text),
# 2000-01-01 (dates) or true (boolean); a row is already live when a live row
# has the same document, country and shipment date.
SHIPMENT_COMPARE = (
    "transfer_from_code", "transfer_to_code", "receipt_date", "shipment_date",
    "completely_received", "shortcut_dimension", "status", "shipping_advice",
)
SHIPMENT_SENTINELS = {
    "transfer_from_code": "",
    "transfer_to_code": "",
    "receipt_date": dt.date(2000, 1, 1),
    "shipment_date": dt.date(2000, 1, 1),
    "completely_received": True,
    "shortcut_dimension": "",
    "status": "",
    "shipping_advice": "",
}
SHIPMENT_SPEC = SyncSpec(
    key=("no", "country"),
    compare=SHIPMENT_COMPARE,
    insert_key=("no", "country", "shipment_date"),
    sentinels=SHIPMENT_SENTINELS,
    scope={"country": DEFAULT_COUNTRY},
)


def is_rate_run() -> Column:
    return F.col("run_id").startswith(RATE_RUN_PREFIX)


def latest_run(responses: DataFrame, rate: bool) -> str | None:
    """The greatest rate run (``fx-``) or price run id present: one scalar."""
    runs = responses.where(is_rate_run() if rate else ~is_rate_run())
    return runs.agg(F.max("run_id")).first()[0]


def price_run_time(run_id: Column, clock: str = "06:20:00") -> Column:
    """A price run's instant: the date of its id (``YYYY-MM-DDTHH:MM:SS``) at ``clock`` UTC."""
    return F.to_timestamp(
        F.concat(F.substring(run_id, 1, 10), F.lit(f"T{clock}Z")), "yyyy-MM-dd'T'HH:mm:ssX"
    )


def as_rejects(df: DataFrame) -> DataFrame:
    return df.select(*REJECT_COLUMNS)


def write_rejects(rejects: DataFrame, area: str) -> str:
    """Write the rejects of one execution into a fresh attempt folder; return it."""
    return versions.write_attempt(as_rejects(rejects), f"{area.rstrip('/')}/rejects")
