"""Builders of small made-up feed rows for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from kennel.schemas import FEED_COLUMNS, FEED_NAMES, TEXT_LANDING_SCHEMA, TYPED_LANDING_SCHEMA

LOADED = dt.datetime(2023, 1, 1, 12, 0, 0)


def typed_row(**values) -> dict:
    """A typed feed row with harmless defaults for every column not given."""
    row = {}
    for name, dtype in FEED_COLUMNS:
        kind = dtype.simpleString()
        if kind.startswith("decimal"):
            row[name] = Decimal("1.00")
        elif kind in ("int", "bigint"):
            row[name] = 1
        elif kind == "date":
            row[name] = dt.date(2021, 1, 1)
        else:
            row[name] = f"{name}-value"
    row.update(source_file="typed/test.csv", loaded_at=LOADED)
    row.update(values)
    return row


def text_row(**values) -> dict:
    """A text feed row: every value a string, dates month/day/year."""
    base = typed_row()
    row = {}
    for name in FEED_NAMES:
        v = base[name]
        row[name] = f"{v.month}/{v.day}/{v.year}" if isinstance(v, dt.date) else str(v)
    row.update(source_file="text/test.csv", loaded_at=LOADED)
    row.update(values)
    return row


def typed_frame(spark, rows: list[dict]):
    names = [f.name for f in TYPED_LANDING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TYPED_LANDING_SCHEMA)


def text_frame(spark, rows: list[dict]):
    names = [f.name for f in TEXT_LANDING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], TEXT_LANDING_SCHEMA)
