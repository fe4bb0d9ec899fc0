"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime
import math


def norm(v, digits: int = 6):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> tuple[list[tuple], list[str]]:
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    return sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=repr), cols
