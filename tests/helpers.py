"""Small input tables built by the tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from price_ledger import schemas

UTC = dt.timezone.utc


def ts(day: int, hour: int = 0, minute: int = 0, month: int = 3) -> dt.datetime:
    return dt.datetime(2024, month, day, hour, minute, tzinfo=UTC)


def responses(spark, rows):
    """rows: (response_id, run_id, feed, city_code, category_code, status, body, fetched_at)."""
    full = [
        (rid, run, feed, city, cat, f"https://x.example.invalid/{rid}", status, body, at)
        for rid, run, feed, city, cat, status, body, at in rows
    ]
    return spark.createDataFrame(full, schemas.RESPONSES)


FEED_ROWS = [
    ("COL", "COL", "COP", "USD", "Datos CO", "json_array", "valor", "vigenciadesde", "iso", ".", None,
     "https://col.example.invalid", True),
    ("BRA", "BRA", "BRL", "USD", "Banco BR", "json_object", "valorCompra", "dataIndicador", "iso", ".",
     None, "https://bra.example.invalid", True),
    ("PER", "PER", "PEN", "USD", "conversor", "html_pair", "sc-ac62c6d1-0 GwlFu", "sc-1c293993-2 cYzQtJ",
     "d MMM yyyy", ",", ".", "https://per.example.invalid", True),
    ("MEX", "MEX", "MXN", "USD", "Banco MX", "html_table", "renglonPar", "renglonPar", "d/M/yyyy", ".",
     ",", "https://mex.example.invalid", True),
    ("LONG", "LONGCOUNTRY", "XXX", "USD", "Larga", "json_array", "valor", "vigenciadesde", "iso", ".",
     None, "https://long.example.invalid", False),
]


def feeds(spark, rows=FEED_ROWS):
    return spark.createDataFrame(rows, schemas.FEEDS)


def history(spark, rows):
    """rows: (value, unit, ref, country, since, until, source, updated_at, deleted_at)."""
    return spark.createDataFrame(rows, schemas.RATE_HISTORY)


def sorted_rows(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
