"""Queries against their reference SQL, run by DuckDB over the same Parquet tables."""

import datetime as dt
import os

import duckdb
import pytest

from price_ledger.plans import queries as Q

TABLES = ("responses", "feeds", "fx_history", "price_live", "manifest", "shipments", "shipment_snapshot")
CASES = {
    "scan_responses": (Q.scan_responses, Q.SCAN_RESPONSES_SQL),
    "latest_responses": (Q.latest_responses, Q.LATEST_RESPONSES_SQL),
    "live_prices": (Q.live_prices, Q.LIVE_PRICES_SQL),
    "live_shipments": (Q.live_shipments, Q.LIVE_SHIPMENTS_SQL),
    "shipment_vanished": (Q.shipment_vanished, Q.SHIPMENT_VANISHED_SQL),
    "shipment_soft_delete": (Q.shipment_soft_delete, Q.SHIPMENT_SOFT_DELETE_SQL),
    "shipment_unseen": (Q.shipment_unseen, Q.SHIPMENT_UNSEEN_SQL),
    "shipment_insert_missing": (Q.shipment_insert_missing, Q.SHIPMENT_INSERT_MISSING_SQL),
    "shipment_sync": (Q.shipment_sync, Q.SHIPMENT_SYNC_SQL),
    "current_rows": (Q.current_rows, Q.CURRENT_ROWS_SQL),
    "history_validation": (Q.history_validation, Q.HISTORY_VALIDATION_SQL),
    "publish_table": (Q.publish_table, Q.PUBLISH_TABLE_SQL),
    "rates_col": (Q.rates_col, Q.RATES_COL_SQL),
    "rates_bra": (Q.rates_bra, Q.RATES_BRA_SQL),
}


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(data_dir):
    conns = {}

    def connect(folder):
        if folder not in conns:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            conns[folder] = con
        return conns[folder]

    return connect


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck, data_dir, folder, name):
    base = os.path.join(data_dir, folder)
    query, sql = CASES[name]
    got = query(spark, base)
    expected = duck(base).execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(expected)
