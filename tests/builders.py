"""Small raw tables built in the test, with the declared schemas."""

from __future__ import annotations

from decimal import Decimal

from voucherlens.schemas import RAW_SCHEMAS
from voucherlens.sources.tables import RawTables


def money(x):
    return None if x is None else Decimal(str(x))


def raw_tables(spark, **rows) -> RawTables:
    """RawTables from lists of tuples per table; missing tables are empty."""
    frames = {}
    for name, schema in RAW_SCHEMAS.items():
        data = rows.get(name, [])
        fixed = []
        for r in data:
            fixed.append(tuple(money(v) if f.dataType.typeName() == "decimal" and v is not None
                               else v for v, f in zip(r, schema.fields)))
        frames[name] = spark.createDataFrame(fixed, schema)
    return RawTables(**frames)


def redemption(cart, customer=1, voucher=10, points=100, day="2025-03-01"):
    return (day, cart, 900 + customer, customer, voucher, points, day)


def code(cart, voucher_code, use_day="2025-03-05"):
    return (cart, voucher_code, use_day)


def sale(tid, voucher_code, discount=100, net=900, store="S1", ref=1, buyer=1, day="2025-03-05",
         qty=1):
    return (tid, buyer, day, store, ref, net, qty, voucher_code, discount)
