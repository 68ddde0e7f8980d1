"""Plain-Python statements of the sequential change rules, applied one row at a time.

They read whole tables into memory and loop, so they only serve as an independent check of
the Spark jobs on small data.
"""

from __future__ import annotations

import math

import pandas as pd


def _none(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows(table) -> list[dict]:
    """Records with native Python values; accepts a pyarrow Table or a pandas DataFrame."""
    if hasattr(table, "to_pylist"):
        return table.to_pylist()
    return [{k: _none(v) for k, v in r.items()} for r in table.to_dict("records")]


def columns(table) -> list[str]:
    return list(table.column_names) if hasattr(table, "column_names") else list(table.columns)


def allowed_lists(allowed: pd.DataFrame) -> dict[str, set[str]]:
    out: dict[str, set[str]] = {}
    for r in rows(allowed):
        out.setdefault(r["column_name"], set()).add(r["value"])
    return out


def _ok(value, values: set[str]) -> bool:
    return value is None or value in values


def _apply(stored: list[dict], changes: list[dict], key: str, cols: list[str], valid, field_op=None, field=None):
    table: dict = {}
    order: list = []
    for r in stored:
        k = r[key]
        if k not in table:
            table[k] = []
            order.append(k)
        table[k].append({c: r[c] for c in cols})
    rejected = []
    for ch in sorted(changes, key=lambda c: c["seq"]):
        k, op = ch[key], ch["op"]
        if not valid(ch):
            rejected.append(ch["seq"])
            continue
        if op in ("insert", "upsert"):
            if op == "insert" and table.get(k):
                rejected.append(ch["seq"])
                continue
            if k not in table:
                order.append(k)
            table[k] = [{c: ch[c] for c in cols}]
        elif op == "delete":
            if k in table:
                table[k] = []
        elif op == field_op:
            for r in table.get(k, []):
                r[field] = ch[field]
    out = [r for k in order for r in table.get(k, [])]
    return out, rejected


def providers_after(providers, changes, allowed, ops=None):
    lists = allowed_lists(allowed)
    cols = columns(providers)
    ch = [c for c in rows(changes) if ops is None or c["op"] in ops]

    def valid(c):
        if c["provider_id"] is None:
            return False
        if c["op"] in ("insert", "upsert"):
            return c["provider_id"] >= 1 and _ok(c["type"], lists["provider_type"])
        return c["op"] in ("set_city", "delete")

    return _apply(rows(providers), ch, "provider_id", cols, valid, "set_city", "city")


def listings_after(listings, providers, changes, allowed, ops=None):
    lists = allowed_lists(allowed)
    provider_ids = {r["provider_id"] for r in rows(providers) if r["provider_id"] is not None}
    cols = columns(listings)
    ch = [c for c in rows(changes) if ops is None or c["op"] in ops]

    def valid(c):
        if c["food_id"] is None:
            return False
        if c["op"] in ("insert", "upsert"):
            return (
                c["food_id"] >= 1
                and c["provider_id"] in provider_ids
                and (c["quantity"] is None or c["quantity"] >= 0)
                and _ok(c["provider_type"], lists["provider_type"])
                and _ok(c["food_type"], lists["food_type"])
                and _ok(c["meal_type"], lists["meal_type"])
            )
        if c["op"] == "set_quantity":
            return c["quantity"] is not None and c["quantity"] >= 0
        return c["op"] == "delete"

    return _apply(rows(listings), ch, "food_id", cols, valid, "set_quantity", "quantity")


def claims_after(claims, listings, receivers, changes, allowed, ops=None):
    lists = allowed_lists(allowed)
    food_ids = {r["food_id"] for r in rows(listings) if r["food_id"] is not None}
    receiver_ids = {r["receiver_id"] for r in rows(receivers) if r["receiver_id"] is not None}
    cols = columns(claims)
    ch = [c for c in rows(changes) if ops is None or c["op"] in ops]

    def valid(c):
        if c["claim_id"] is None:
            return False
        if c["op"] in ("insert", "upsert"):
            return (
                c["claim_id"] >= 1
                and (c["food_id"] is None or c["food_id"] in food_ids)
                and (c["receiver_id"] is None or c["receiver_id"] in receiver_ids)
                and _ok(c["status"], lists["status"])
            )
        return c["op"] == "delete"

    return _apply(rows(claims), ch, "claim_id", cols, valid)


def as_sorted_tuples(records: list[dict], cols: list[str]) -> list[tuple]:
    def key(t):
        return tuple((v is None, str(type(v)), v if v is not None else 0) for v in t)

    return sorted((tuple(r[c] for c in cols) for r in records), key=key)
