"""Small typed tables built row by row for tests."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from stockwright.sources.schemas import SCHEMAS


def _conv(v, dtype):
    name = dtype.typeName()
    if v is None:
        return None
    if name == "decimal":
        return Decimal(str(v))
    if name == "timestamp_ntz" and isinstance(v, str):
        return datetime.fromisoformat(v)
    if name == "date" and isinstance(v, str):
        return date.fromisoformat(v)
    if name == "array":
        return [_conv(x, dtype.elementType) for x in v]
    if name == "struct":
        return tuple(_conv(v.get(f.name), f.dataType) for f in dtype.fields)
    return v


def table(spark, name: str, rows: list[dict]):
    schema = SCHEMAS[name]
    data = [tuple(_conv(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def res(res_id, stock, threshold, supplier_id=1, name=None, **kw):
    return dict(res_id=res_id, stock_level=stock, threshold=threshold, supplier_id=supplier_id,
                name=name or f"item {res_id}", **kw)


def use(log_id, res_id, when, qty, **kw):
    return dict(log_id=log_id, res_id=res_id, date_used=when, quantity_used=qty, **kw)


def req(request_id, res_id, when, qty, **kw):
    return dict(request_id=request_id, res_id=res_id, requested_at=when, quantity_used=qty, **kw)
