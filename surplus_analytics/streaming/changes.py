"""Merging change feeds into the stored tables continuously.

The change feed is read as a stream. Changes must take effect in ``seq`` order whatever grouping
they arrive in, and changes of different keys never touch each other. So each micro-batch is added
to a change log, and the keys that it names are worked out anew: their rows in the base tables,
with all their changes in the log, go through the same rules as the batch jobs
(``operators.changes``). The result replaces these keys' rows in the newest snapshot, and their
rejected changes in the ``rejected`` table.

Tables, rejected changes and the log rows of a micro-batch are committed together with its id. A
replayed micro-batch that was already committed is skipped, and the checkpoint makes a restart
resume after the last committed one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from .. import schema as S
from ..operators import changes as M
from ..sources.snapshots import SnapshotStore
from ..sources.tables import Tables
from .claims import run_to_end

Applier = Callable[[Tables, DataFrame], M.ChangeResult]

LOG = "change_log"
REJECTED = "rejected"


def merge_feed(feed: DataFrame, base: Tables, apply: Applier, key: str, tables: tuple[str, ...], root: str) -> SnapshotStore:
    """Run the feed to its end, merging each micro-batch into ``tables``; returns the store.

    ``key`` names the column that the changes and all of ``tables`` share.
    """
    spark = feed.sparkSession
    store = SnapshotStore(spark, f"{root}/output", base=dict(base.items()))

    def merge(batch: DataFrame, batch_id: int) -> None:
        _, last_batch, _ = store.head()
        if last_batch is not None and batch_id <= last_batch:
            return
        stage = store.begin(batch_id)
        changed = stage.write(LOG, batch)
        if changed.isEmpty():
            return
        keys = changed.select(key).distinct()

        def named(df: DataFrame, how: str) -> DataFrame:
            return df.join(keys, df[key].eqNullSafe(keys[key]), how)

        earlier = store.history(LOG)
        log = changed if earlier is None else changed.unionByName(earlier)
        result = apply(base.replace(**{t: named(base.get(t), "left_semi") for t in tables}), named(log, "left_semi"))
        for t in tables:
            stage.write(t, named(store.read(t), "left_anti").unionByName(result.tables[t]))
        rejected = result.rejected
        if store.path_of(REJECTED) is not None:
            rejected = named(store.read(REJECTED), "left_anti").unionByName(rejected)
        stage.write(REJECTED, rejected)
        stage.commit()

    run_to_end(feed.writeStream.foreachBatch(merge), f"{root}/checkpoint")
    return store


def merge_listing_changes(feed: DataFrame, base: Tables, allowed: DataFrame, root: str) -> SnapshotStore:
    """Merge listing changes into the listings, and their deletes into the claims."""
    return merge_feed(feed, base, lambda t, batch: M.apply_listing_changes(t, batch, allowed), "food_id",
                      (S.FOOD_LISTINGS, S.CLAIMS), root)


def merge_claim_changes(feed: DataFrame, base: Tables, allowed: DataFrame, root: str) -> SnapshotStore:
    return merge_feed(feed, base, lambda t, batch: M.apply_claim_changes(t, batch, allowed), "claim_id", (S.CLAIMS,), root)
