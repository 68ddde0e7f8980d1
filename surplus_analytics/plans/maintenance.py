"""Change jobs: apply a change batch to the stored tables, quarantine the rows that break a
rule, write the changed tables as a new snapshot and publish it only when every write
succeeded.

Each job starts a snapshot store in a fresh folder under the session's shared work folder,
with the stored tables as its base, and returns the published result read back from the
snapshot (so the returned plan starts at the written files, not at the batch's lineage).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schema as S
from ..operators import changes as M
from ..operators import integrity as V
from ..operators.change_scope import rows_in_reach
from ..operators.stored_reports import StoredReports
from ..session import new_run_folder
from ..sources.snapshots import SnapshotStore
from ..sources.tables import Tables, read_allowed_values, read_table, read_tables


def _store(spark: SparkSession, job: str, t: Tables) -> SnapshotStore:
    return SnapshotStore(spark, new_run_folder(spark, job), base=dict(t.items()))


def publish(spark: SparkSession, job: str, t: Tables, result: M.ChangeResult) -> SnapshotStore:
    """Commit the changed tables (and the rejected rows, under the job's name) as one version."""
    store = _store(spark, job, t)
    store.commit(result.tables, {job: result.rejected})
    return store


def _survivors(store: SnapshotStore, names: tuple[str, ...]) -> DataFrame:
    return M.surviving_keys({n: store.read(n) for n in names})


def _inputs(spark: SparkSession, data_dir: str, batch: str) -> tuple[Tables, DataFrame, DataFrame]:
    return read_tables(spark, data_dir), read_table(spark, data_dir, batch), read_allowed_values(spark, data_dir)


# Providers ----------------------------------------------------------------------------------


def insert_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, allowed = _inputs(spark, data_dir, S.PROVIDER_CHANGES)
    return publish(spark, "insert_providers", t, M.insert_providers(t, batch, allowed)).read(S.PROVIDERS)


def upsert_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, allowed = _inputs(spark, data_dir, S.PROVIDER_CHANGES)
    return publish(spark, "upsert_providers", t, M.upsert_providers(t, batch, allowed)).read(S.PROVIDERS)


def update_provider_city(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, _ = _inputs(spark, data_dir, S.PROVIDER_CHANGES)
    return publish(spark, "update_provider_city", t, M.update_provider_city(t, batch)).read(S.PROVIDERS)


def delete_providers_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, _ = _inputs(spark, data_dir, S.PROVIDER_CHANGES)
    store = publish(spark, "delete_providers_cascade", t, M.delete_providers(t, batch, "cascade"))
    return _survivors(store, (S.PROVIDERS, S.FOOD_LISTINGS, S.CLAIMS))


def delete_providers_restrict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome per named provider; only unreferenced providers are deleted and written."""
    t, batch, _ = _inputs(spark, data_dir, S.PROVIDER_CHANGES)
    publish(spark, "delete_providers_restrict", t, M.delete_providers(t, batch, "restrict"))
    return M.delete_outcomes(t, batch)


def apply_provider_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, allowed = _inputs(spark, data_dir, S.PROVIDER_CHANGES)
    return publish(spark, "apply_provider_changes", t, M.apply_provider_changes(t, batch, allowed)).read(
        S.PROVIDERS
    )


# Listings -----------------------------------------------------------------------------------


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, allowed = _inputs(spark, data_dir, S.LISTING_CHANGES)
    return publish(spark, "upsert_listings", t, M.upsert_listings(t, batch, allowed)).read(S.FOOD_LISTINGS)


def update_listing_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, allowed = _inputs(spark, data_dir, S.LISTING_CHANGES)
    result = M.update_listing_quantity(t, batch, allowed)
    return publish(spark, "update_listing_quantity", t, result).read(S.FOOD_LISTINGS)


def delete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, _ = _inputs(spark, data_dir, S.LISTING_CHANGES)
    store = publish(spark, "delete_listings", t, M.delete_listings(t, batch))
    return _survivors(store, (S.FOOD_LISTINGS, S.CLAIMS))


def apply_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, allowed = _inputs(spark, data_dir, S.LISTING_CHANGES)
    result = M.apply_listing_changes(t, batch, allowed)
    return publish(spark, "apply_listing_changes", t, result).read(S.FOOD_LISTINGS)


# Claims and receivers -----------------------------------------------------------------------


def upsert_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, allowed = _inputs(spark, data_dir, S.CLAIM_CHANGES)
    return publish(spark, "upsert_claims", t, M.upsert_claims(t, batch, allowed)).read(S.CLAIMS)


def delete_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, _ = _inputs(spark, data_dir, S.CLAIM_CHANGES)
    return publish(spark, "delete_claims", t, M.delete_claims(t, batch)).read(S.CLAIMS)


def apply_claim_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, allowed = _inputs(spark, data_dir, S.CLAIM_CHANGES)
    return publish(spark, "apply_claim_changes", t, M.apply_claim_changes(t, batch, allowed)).read(S.CLAIMS)


def delete_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t, batch, _ = _inputs(spark, data_dir, S.RECEIVER_DELETIONS)
    store = publish(spark, "delete_receivers", t, M.delete_receivers(t, batch))
    return _survivors(store, (S.RECEIVERS, S.CLAIMS))


def change_batch_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of all four batches against the stored tables; nothing is written."""
    t = read_tables(spark, data_dir)
    return V.change_batch_rejections(
        t,
        read_table(spark, data_dir, S.PROVIDER_CHANGES),
        read_table(spark, data_dir, S.LISTING_CHANGES),
        read_table(spark, data_dir, S.CLAIM_CHANGES),
        read_table(spark, data_dir, S.RECEIVER_DELETIONS),
        read_allowed_values(spark, data_dir),
    )


def _steps(allowed: DataFrame) -> dict[str, tuple[str, Callable[[Tables, DataFrame], M.ChangeResult]]]:
    """Per table, its change batch and how to apply it; parents come first."""
    return {
        S.PROVIDERS: (S.PROVIDER_CHANGES, lambda t, batch: M.apply_provider_changes(t, batch, allowed)),
        S.RECEIVERS: (S.RECEIVER_DELETIONS, M.delete_known_receivers),
        S.FOOD_LISTINGS: (S.LISTING_CHANGES, lambda t, batch: M.apply_listing_changes(t, batch, allowed)),
        S.CLAIMS: (S.CLAIM_CHANGES, lambda t, batch: M.apply_claim_changes(t, batch, allowed)),
    }


def apply_all_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the provider, receiver, listing and claim batches one after another, publish the four
    tables together, and report per table the rows before and after and the changes rejected."""
    before, allowed = read_tables(spark, data_dir), read_allowed_values(spark, data_dir)
    store = _store(spark, "apply_all_changes", before)
    stage = store.begin()
    after, counts = before, []
    count = lambda df: df.agg(F.count(F.lit(1))).scalar()
    for table, (name, apply) in _steps(allowed).items():
        batch = read_table(spark, data_dir, name)
        result = apply(after, batch)
        # No later step changes this table. What is removed from its children is left to their own steps.
        after = after.replace(**result.tables | {table: stage.write(table, result.tables[table])})
        rejected = stage.quarantine(name, result.rejected)
        counts.append((table, count(batch), count(rejected)))
    stage.commit()
    one = spark.range(1)
    return reduce(DataFrame.unionByName, [
        one.select(
            F.lit(table).alias("table_name"), count(before.get(table)).alias("rows_before"), read.alias("changes_read"),
            rejected.alias("changes_rejected"), count(after.get(table)).alias("rows_after"))
        for table, read, rejected in counts
    ])


def update_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fourteen reports, bring them up to date after all four change batches, and return
    each group's value before and after.

    The batches are applied only to the rows they can reach. Only the differences that this makes
    are added to the stored reports.
    """
    t, allowed = read_tables(spark, data_dir), read_allowed_values(spark, data_dir)
    reports = StoredReports(SnapshotStore(spark, new_run_folder(spark, "stored_reports")))
    reports.build(t)
    stored = reports.values("value_before")
    batches = {name: read_table(spark, data_dir, name) for name, _ in _steps(allowed).values()}
    # No report reads the times of claims or the expiry of lots, so they are not carried along.
    untimed = t.replace(
        food_listings=t.food_listings.withColumn("expiry_date", F.lit(None).cast("string")),
        claims=t.claims.withColumn("timestamp", F.lit(None).cast("string")))
    before = rows_in_reach(untimed, *batches.values())
    before = before.replace(**{name: M.materialize(df) for name, df in before.items()})
    after = before
    for name, apply in _steps(allowed).values():
        changed = apply(after, batches[name]).tables
        after = after.replace(**{n: M.materialize(df) for n, df in changed.items()})
    reports.update(before, after)
    group = ["report", "group_id", "group_name"]
    both = stored.unionByName(reports.values("value_after"), allowMissingColumns=True)
    return both.groupBy(group).agg(F.max("value_before").alias("value_before"), F.max("value_after").alias("value_after"))
