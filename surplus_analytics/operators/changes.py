"""Applying change batches: inserts, upserts, field updates and cascading deletes.

A batch is meant to be applied one row at a time in ``seq`` order, each row seeing the effects
of the earlier ones. Rows for different keys never interact, so the sequential fold splits
by key and becomes set operations:

* whether a key exists just before a row is the last earlier insert/upsert (exists) or delete
  (gone) of that key, else whether the stored table holds it: a running ``last`` per key in
  ``seq`` order, computed as a blocked prefix scan so that no key sits in one task;
* the final content of a key is set by its last accepted insert, upsert or delete
  (``max_by`` on ``seq``), and a field update (``set_city``, ``set_quantity``) counts only when
  it comes after that row;
* keys with no content-setting row keep their stored rows, with the latest field update.

The stored table is touched by two joins with per-key summaries of the batch; it is never
sorted or grouped. Static rules (null or invalid ids, domains, references) come from
``integrity``; rows breaking them, and inserts of a key that exists at that moment, are
returned as rejected rows with a reason for quarantine.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schema as S
from ..session import work_root
from ..sources.tables import Tables
from .integrity import claim_change_checks, listing_change_checks, provider_change_checks


@dataclass(frozen=True)
class ChangeSpec:
    """How a change batch maps onto a table."""

    table: str
    key: str
    field_op: str | None = None  # op that sets one column of existing rows
    field: str | None = None  # the column it sets

    @property
    def columns(self) -> list[str]:
        return S.columns_of(self.table)


PROVIDER_SPEC = ChangeSpec(S.PROVIDERS, "provider_id", "set_city", "city")
LISTING_SPEC = ChangeSpec(S.FOOD_LISTINGS, "food_id", "set_quantity", "quantity")
CLAIM_SPEC = ChangeSpec(S.CLAIMS, "claim_id")

WRITE_OPS = ("insert", "upsert")


@dataclass(frozen=True)
class ChangeResult:
    """The tables after a batch and the change rows that were not applied."""

    tables: dict[str, DataFrame]
    rejected: DataFrame
    deleted: DataFrame | None = None  # keys that a delete row removed from the changed table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a batch-sized intermediate into the shared checkpoint folder, so the several
    steps and writes that read it start from its files instead of recomputing its joins."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _reason(rules: dict[str, Column]) -> Column:
    """Comma-separated names of the rules that hold; null when none does."""
    names = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]))
    return F.when(F.size(names) > 0, F.concat_ws(",", names))


# Rows of one key are scanned in blocks of this many consecutive seq values, so a key that
# holds a large share of a batch is still spread over many tasks.
SEQ_BLOCK = 4096


def with_existence(changes: DataFrame, key: str, block: int = SEQ_BLOCK) -> DataFrame:
    """Add ``_exists_before``: whether the key exists just before each row, as far as earlier
    rows of the batch tell (insert or upsert: yes; delete: no); null when no earlier row of
    the key sets it, so the stored table decides.

    This is a running "last non-null" per key, computed as a two-level prefix scan: within
    each (key, seq block) by a window of bounded size, and across blocks by a window over one
    summary row per block. No window partition holds more than ``block`` rows of a key.
    """
    setter = F.when(F.col("op").isin(*WRITE_OPS), F.lit(True)).when(F.col("op") == "delete", F.lit(False))
    rows = changes.withColumn("_block", F.floor(F.col("seq") / block)).withColumn("_set", setter)
    earlier_in_block = (
        Window.partitionBy(key, "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = rows.withColumn("_local", F.last("_set", ignorenulls=True).over(earlier_in_block))
    blocks = (
        rows.where(F.col("_set").isNotNull())
        .groupBy(key, "_block")
        .agg(F.max_by("_set", "seq").alias("_block_last"))
    )
    # One row per (key, block); a block without a setter carries the last one of earlier blocks.
    earlier_blocks = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.select(key, "_block")
        .distinct()
        .join(blocks, [key, "_block"], "left")
        .withColumn("_carry", F.last("_block_last", ignorenulls=True).over(earlier_blocks))
        .select(key, "_block", "_carry")
    )
    return (
        rows.join(carried, [key, "_block"], "left")
        .withColumn("_exists_before", F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_block", "_set", "_local", "_carry")
    )


def fold_changes(stored: DataFrame, changes: DataFrame, spec: ChangeSpec) -> ChangeResult:
    """Apply statically valid change rows to ``stored`` in ``seq`` order, per key.

    ``changes`` holds seq, op, the key and the table's other columns. Ops: insert (rejected if
    the key exists at that moment), upsert (replace every row of the key by one row, or add),
    delete (remove every row of the key) and ``spec.field_op`` (set ``spec.field`` on every row
    of the key present at that moment). Returns the new table and the rejected inserts.
    """
    key, cols = spec.key, spec.columns
    payload = [c for c in cols if c != key]

    # Stored keys the batch mentions: a semi join keeps the stored table on the probe side.
    mentioned = changes.select(key).where(F.col(key).isNotNull()).distinct()
    present = stored.select(key).join(mentioned, key, "left_semi").distinct().withColumn("_stored", F.lit(True))
    ordered = materialize(
        with_existence(changes, key)
        .join(present, key, "left")
        .withColumn("_exists_before", F.coalesce(F.col("_exists_before"), F.col("_stored"), F.lit(False)))
        .withColumn("_accepted", ~((F.col("op") == "insert") & F.col("_exists_before")))
    )
    rejected = ordered.where(~F.col("_accepted")).select(
        *changes.columns, F.lit("key_exists").alias("reason")
    )
    accepted = ordered.where(F.col("_accepted"))

    # Last content-setting row per key.
    last = (
        accepted.where(F.col("op").isin("insert", "upsert", "delete"))
        .groupBy(key)
        .agg(F.max_by(F.struct("seq", "op", *payload), F.col("seq")).alias("_last"))
        .select(key, F.col("_last.seq").alias("_set_seq"), "_last")
    )

    # Latest field update after that row (or any, when the key has none).
    if spec.field_op is not None:
        updates = (
            accepted.where(F.col("op") == spec.field_op)
            .join(last.select(key, "_set_seq"), key, "left")
            .where(F.col("_set_seq").isNull() | (F.col("seq") > F.col("_set_seq")))
            .groupBy(key)
            .agg(F.max_by(F.col(spec.field), F.col("seq")).alias("_new_value"))
            .withColumn("_has_update", F.lit(True))
        )
    else:
        updates = None

    def with_update(df: DataFrame, current: Column) -> DataFrame:
        if updates is None:
            return df
        joined = df.join(updates, key, "left")
        value = F.when(F.col("_has_update"), F.col("_new_value")).otherwise(current)
        return joined.withColumn(spec.field, value).drop("_new_value", "_has_update")

    kept = stored.join(last.select(key), key, "left_anti")
    kept = with_update(kept, F.col(spec.field) if spec.field else None).select(*cols)

    written = last.where(F.col("_last.op").isin(*WRITE_OPS)).select(
        key, *[F.col(f"_last.{c}").alias(c) for c in payload]
    )
    written = with_update(written, F.col(spec.field) if spec.field else None).select(*cols)
    deleted = accepted.where((F.col("op") == "delete") & F.col("_exists_before")).select(key).distinct()
    return ChangeResult({spec.table: kept.unionByName(written)}, rejected, deleted)


def _split(checked: DataFrame, rules_by_op: dict[str, dict[str, Column]], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split checked change rows into (valid rows, rejected rows with reason)."""
    reason = F.lit(None).cast("string")
    for op, rules in rules_by_op.items():
        reason = F.when(F.col("op") == op, _reason(rules)).otherwise(reason)
    known = F.col("op").isin(*rules_by_op)
    reason = F.when(known, reason).otherwise(F.lit("unknown_op"))
    tagged = materialize(checked.withColumn("reason", reason))
    valid = tagged.where(F.col("reason").isNull()).select(*columns)
    rejected = tagged.where(F.col("reason").isNotNull()).select(*columns, "reason")
    return valid, rejected


def _only(changes: DataFrame, ops: tuple[str, ...] | None) -> DataFrame:
    return changes if ops is None else changes.where(F.col("op").isin(*ops))


def _cascade_from_listings(claims: DataFrame, removed_food_ids: DataFrame) -> DataFrame:
    ids = removed_food_ids.select("food_id").where(F.col("food_id").isNotNull()).distinct()
    return claims.join(ids, "food_id", "left_anti").select(*S.columns_of(S.CLAIMS))


# ---------------------------------------------------------------------------------------------
# Providers


def apply_provider_changes(
    t: Tables, changes: DataFrame, allowed: DataFrame, ops: tuple[str, ...] | None = None
) -> ChangeResult:
    """Apply provider changes (insert, upsert, set_city, delete with cascade) in seq order.

    ``ops`` restricts the batch to some ops, e.g. ``("upsert",)`` for an upsert-only run.
    Deleting a provider that exists at that moment removes the listings naming its id and the
    claims on those listings.
    """
    cols = changes.columns
    checked = provider_change_checks(_only(changes, ops), allowed)
    static = {"null_key": F.col("null_key"), "bad_id": F.col("bad_id"), "bad_domain": F.col("bad_domain")}
    valid, rejected = _split(
        checked,
        {"insert": static, "upsert": static, "set_city": {"null_key": F.col("null_key")},
         "delete": {"null_key": F.col("null_key")}},
        cols,
    )
    folded = fold_changes(t.providers, valid, PROVIDER_SPEC)
    tables = dict(folded.tables)
    if ops is None or "delete" in ops:
        removed = t.food_listings.join(folded.deleted, "provider_id", "left_semi").select("food_id")
        tables[S.FOOD_LISTINGS] = t.food_listings.join(folded.deleted, "provider_id", "left_anti").select(
            *S.columns_of(S.FOOD_LISTINGS)
        )
        tables[S.CLAIMS] = _cascade_from_listings(t.claims, removed)
    return ChangeResult(tables, rejected.unionByName(folded.rejected))


def insert_providers(t: Tables, changes: DataFrame, allowed: DataFrame) -> ChangeResult:
    """Add providers from the batch's insert rows; an id already stored, or added by an earlier
    insert of the batch, is rejected."""
    return apply_provider_changes(t, changes, allowed, ("insert",))


def upsert_providers(t: Tables, changes: DataFrame, allowed: DataFrame) -> ChangeResult:
    """Insert or fully replace providers from the batch's upsert rows; the latest seq wins."""
    return apply_provider_changes(t, changes, allowed, ("upsert",))


def update_provider_city(t: Tables, changes: DataFrame) -> ChangeResult:
    """Set the city (null allowed) of stored providers from set_city rows; the latest seq per id
    wins, rows without an id are ignored and unknown ids change nothing."""
    rows = changes.where((F.col("op") == "set_city") & F.col("provider_id").isNotNull())
    folded = fold_changes(t.providers, rows, PROVIDER_SPEC)
    return folded


def delete_providers(t: Tables, changes: DataFrame, on_delete: str = "cascade") -> ChangeResult:
    """Delete the providers named by delete rows.

    ``cascade`` also removes these providers' listings and the claims on them. Listings naming an
    id that no provider has stay.
    ``restrict`` deletes only providers no listing refers to; see ``delete_outcomes``.
    """
    ids = changes.where((F.col("op") == "delete") & F.col("provider_id").isNotNull()).select("provider_id").distinct()
    if on_delete == "restrict":
        outcomes = delete_outcomes(t, changes)
        deleted = outcomes.where(F.col("outcome") == "deleted").select("provider_id")
        return ChangeResult(
            {S.PROVIDERS: t.providers.join(deleted, "provider_id", "left_anti")},
            outcomes.where(F.col("outcome") == "refused"),
        )
    if on_delete != "cascade":
        raise ValueError(f"on_delete must be 'cascade' or 'restrict', not {on_delete!r}")
    ids = t.providers.join(ids, "provider_id", "left_semi").select("provider_id").distinct()
    removed = t.food_listings.join(ids, "provider_id", "left_semi").select("food_id")
    return ChangeResult(
        {
            S.PROVIDERS: t.providers.join(ids, "provider_id", "left_anti"),
            S.FOOD_LISTINGS: t.food_listings.join(ids, "provider_id", "left_anti").select(
                *S.columns_of(S.FOOD_LISTINGS)
            ),
            S.CLAIMS: _cascade_from_listings(t.claims, removed),
        },
        changes.limit(0).withColumn("reason", F.lit(None).cast("string")),
    )


def delete_outcomes(t: Tables, changes: DataFrame) -> DataFrame:
    """Per distinct provider id of the delete rows: not_found, refused (a listing refers to it)
    or deleted."""
    ids = changes.where((F.col("op") == "delete") & F.col("provider_id").isNotNull()).select("provider_id").distinct()
    stored = t.providers.select("provider_id").distinct().withColumn("_stored", F.lit(True))
    referenced = (
        t.food_listings.select("provider_id").where(F.col("provider_id").isNotNull()).distinct()
        .withColumn("_referenced", F.lit(True))
    )
    return (
        ids.join(stored, "provider_id", "left")
        .join(referenced, "provider_id", "left")
        .select(
            "provider_id",
            F.when(F.col("_stored").isNull(), F.lit("not_found"))
            .when(F.col("_referenced"), F.lit("refused"))
            .otherwise(F.lit("deleted"))
            .alias("outcome"),
        )
    )


# ---------------------------------------------------------------------------------------------
# Listings


def apply_listing_changes(
    t: Tables, changes: DataFrame, allowed: DataFrame, ops: tuple[str, ...] | None = None
) -> ChangeResult:
    """Apply listing changes (insert, upsert, set_quantity, delete with its claims) in seq
    order. Inserts and upserts need an existing provider and allowed categories; a quantity
    must not be negative, and set_quantity needs one."""
    cols = changes.columns
    checked = listing_change_checks(_only(changes, ops), t.providers, allowed)
    writes = {
        "null_key": F.col("null_key"),
        "bad_id": F.col("bad_id"),
        "bad_domain": F.col("bad_domain"),
        "unknown_reference": F.col("unknown_reference"),
    }
    valid, rejected = _split(
        checked,
        {
            "insert": writes,
            "upsert": writes,
            "set_quantity": {"null_key": F.col("null_key"), "bad_quantity": F.col("bad_quantity")},
            "delete": {"null_key": F.col("null_key")},
        },
        cols,
    )
    folded = fold_changes(t.food_listings, valid, LISTING_SPEC)
    tables = dict(folded.tables)
    if ops is None or "delete" in ops:
        tables[S.CLAIMS] = _cascade_from_listings(t.claims, folded.deleted)
    return ChangeResult(tables, rejected.unionByName(folded.rejected))


def upsert_listings(t: Tables, changes: DataFrame, allowed: DataFrame) -> ChangeResult:
    return apply_listing_changes(t, changes, allowed, ("upsert",))


def update_listing_quantity(t: Tables, changes: DataFrame, allowed: DataFrame) -> ChangeResult:
    return apply_listing_changes(t, changes, allowed, ("set_quantity",))


def delete_listings(t: Tables, changes: DataFrame) -> ChangeResult:
    """Remove the listing rows whose food_id a delete row names, and their claims. Claims naming
    an id that no listing has stay."""
    named = changes.where((F.col("op") == "delete") & F.col("food_id").isNotNull()).select("food_id").distinct()
    ids = t.food_listings.join(named, "food_id", "left_semi").select("food_id").distinct()
    return ChangeResult(
        {
            S.FOOD_LISTINGS: t.food_listings.join(ids, "food_id", "left_anti"),
            S.CLAIMS: _cascade_from_listings(t.claims, ids),
        },
        changes.limit(0).withColumn("reason", F.lit(None).cast("string")),
    )


# ---------------------------------------------------------------------------------------------
# Claims and receivers


def apply_claim_changes(
    t: Tables, changes: DataFrame, allowed: DataFrame, ops: tuple[str, ...] | None = None
) -> ChangeResult:
    """Apply claim changes (upsert, delete) in seq order. An upsert needs existing listing and
    receiver (when given) and an allowed status; any status may follow any other."""
    cols = changes.columns
    checked = claim_change_checks(_only(changes, ops), t.food_listings, t.receivers, allowed)
    writes = {
        "null_key": F.col("null_key"),
        "bad_id": F.col("bad_id"),
        "bad_domain": F.col("bad_domain"),
        "unknown_reference": F.col("unknown_reference"),
    }
    valid, rejected = _split(
        checked, {"upsert": writes, "insert": writes, "delete": {"null_key": F.col("null_key")}}, cols
    )
    folded = fold_changes(t.claims, valid, CLAIM_SPEC)
    return ChangeResult(folded.tables, rejected.unionByName(folded.rejected))


def upsert_claims(t: Tables, changes: DataFrame, allowed: DataFrame) -> ChangeResult:
    return apply_claim_changes(t, changes, allowed, ("upsert",))


def delete_claims(t: Tables, changes: DataFrame) -> ChangeResult:
    """Remove every claim row whose claim_id a delete row names; unknown ids change nothing."""
    ids = changes.where((F.col("op") == "delete") & F.col("claim_id").isNotNull()).select("claim_id").distinct()
    return ChangeResult(
        {S.CLAIMS: t.claims.join(ids, "claim_id", "left_anti")},
        changes.limit(0).withColumn("reason", F.lit(None).cast("string")),
    )


def delete_receivers(t: Tables, deletions: DataFrame) -> ChangeResult:
    """Remove the named receivers and every claim naming them; repeats act once."""
    ids = deletions.select("receiver_id").where(F.col("receiver_id").isNotNull()).distinct()
    return ChangeResult(
        {
            S.RECEIVERS: t.receivers.join(ids, "receiver_id", "left_anti"),
            S.CLAIMS: t.claims.join(ids, "receiver_id", "left_anti").select(*S.columns_of(S.CLAIMS)),
        },
        deletions.limit(0).withColumn("reason", F.lit(None).cast("string")),
    )


def delete_known_receivers(t: Tables, deletions: DataFrame) -> ChangeResult:
    """As ``delete_receivers``, but claims naming an id that no receiver has stay."""
    return delete_receivers(t, deletions.join(t.receivers.select("receiver_id"), "receiver_id", "left_semi"))


def surviving_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value) for every row of the given tables, repeats kept: what a cascade
    left standing."""
    return _union(
        [
            df.select(F.lit(name).alias("table_name"), F.col(S.PRIMARY_KEYS[name]).alias("key_value"))
            for name, df in tables.items()
        ]
    )
