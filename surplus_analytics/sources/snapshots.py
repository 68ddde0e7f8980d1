"""Versioned table snapshots on a shared folder.

Parquet has no row-level update, and overwriting a path that the same plan reads destroys
it. So a change never touches the data it reads: every attempt to write a version puts each
table in a folder of its own, and a small commit record naming those folders is written
only after all of them were written. Readers follow the newest commit; an attempt that
failed part-way has no commit and stays invisible. Nothing is ever overwritten or deleted:
rerunning a batch on the same version writes the same rows into a new version.

Layout under ``root``::

    data/<table>/v=<n>-<attempt>/        table contents
    quarantine/<name>/v=<n>-<attempt>/   rejected change rows, with the reason
    _commits/v=<n>-<attempt>/            one JSON row per table of the version, written last

A commit row may also carry the streaming micro-batch that produced it and the highest
change ``seq`` applied so far, which lets a restarted stream skip a batch that was already
committed. All reads and writes go through Spark, so the folder may be on any file system
the cluster shares. One writer at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("max_seq", T.LongType()),
    ]
)


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        """``base`` gives the tables as they stand before any commit of this store."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        self._log: list[tuple] | None = None

    def commits(self) -> list[tuple]:
        """The commit log: (table_name, path, version, batch_id, max_seq) rows. It is read from
        the folder once and then kept up to date by this store's own commits."""
        if self._log is None:
            try:
                rows = self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits").collect()
                self._log = [tuple(r) for r in rows]
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
                self._log = []
        return self._log

    def head(self) -> tuple[int, int | None, int | None]:
        """(newest committed version, its micro-batch id, its highest applied seq); version 0
        before the first commit."""
        log = self.commits()
        if not log:
            return 0, None, None
        newest = max(log, key=lambda r: r[2])
        return newest[2], newest[3], newest[4]

    def version(self) -> int:
        return self.head()[0]

    def path_of(self, table: str) -> str | None:
        rows = [r for r in self.commits() if r[0] == table]
        return max(rows, key=lambda r: r[2])[1] if rows else None

    def read(self, table: str) -> DataFrame:
        """The newest committed snapshot of ``table``, else its base table."""
        path = self.path_of(table)
        if path is not None:
            return self.spark.read.parquet(path)
        if table in self.base:
            return self.base[table]
        raise KeyError(f"no snapshot or base table for {table!r}")

    def history(self, table: str, schema: T.StructType | str | None = None) -> DataFrame | None:
        """The rows of every committed snapshot of ``table``, for tables whose versions add to each
        other. One read covers all of them, so plans don't grow with the versions. None before the
        first commit. ``schema`` is needed where a version may hold no file at all."""
        paths = [r[1] for r in self.commits() if r[0] == table]
        if not paths:
            return None
        reader = self.spark.read.option("basePath", f"{self.root}/data/{table}")
        return (reader.schema(schema) if schema else reader).parquet(*paths).drop("v")

    def begin(self, batch_id: int | None = None, max_seq: int | None = None) -> Stage:
        """Start writing the next version; nothing is visible until ``Stage.commit``."""
        return Stage(self, self.version() + 1, batch_id, max_seq)

    def commit(
        self,
        tables: dict[str, DataFrame],
        quarantine: dict[str, DataFrame] | None = None,
        batch_id: int | None = None,
        max_seq: int | None = None,
    ) -> int:
        """Write every table (and the rejected rows) as the next version, then publish it.

        If any write fails, nothing is published and readers keep the previous version.
        """
        stage = self.begin(batch_id, max_seq)
        for name, df in tables.items():
            stage.write(name, df)
        for name, df in (quarantine or {}).items():
            stage.quarantine(name, df)
        return stage.commit()

    def quarantined(self, name: str) -> DataFrame:
        """Every rejected row recorded under ``name``, over all committed versions."""
        paths = [r[1] for r in self.commits() if r[0] == f"quarantine/{name}"]
        if not paths:
            raise KeyError(f"nothing was quarantined as {name!r}")
        return self.spark.read.parquet(*paths)


class Stage:
    """The tables of one version being written; published together by ``commit``."""

    def __init__(self, store: SnapshotStore, version: int, batch_id: int | None, max_seq: int | None):
        self.store = store
        self.version = version
        self.batch_id = batch_id
        self.max_seq = max_seq
        self.tag = f"v={version}-{uuid.uuid4().hex[:12]}"
        self.paths: dict[str, str] = {}

    def write_part(self, name: str, df: DataFrame, partition: str) -> DataFrame:
        """Write rows that add to those of earlier versions, in a folder for each value of
        ``partition``, and return them read back from the files."""
        path = f"{self.store.root}/data/{name}/{self.tag}"
        df.write.partitionBy(partition).parquet(path)
        self.paths[name] = path
        return self.store.spark.read.schema(df.schema).parquet(path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table of the version and return it read back from the files, so later
        steps start from the written data instead of recomputing its lineage."""
        path = f"{self.store.root}/data/{name}/{self.tag}"
        df.write.parquet(path)
        self.paths[name] = path
        return self.store.spark.read.parquet(path)

    def write_kept(self, name: str, df: DataFrame, rule: str, kept: str) -> DataFrame:
        """Write the first rows of the table ``name``, which is the folder that ``write_checked`` adds
        rows to whose ``rule`` is ``kept``, and return them read back from the files."""
        self.paths[f"checked/{name}"] = f"{self.store.root}/data/{name}/{self.tag}"
        self.paths[name] = f"{self.paths[f'checked/{name}']}/{rule}={kept}"
        df.write.parquet(self.paths[name])
        return self.store.spark.read.schema(df.schema).parquet(self.paths[name])

    def write_checked(self, name: str, df: DataFrame, rule: str) -> DataFrame:
        """Add checked rows to those of ``write_kept``, in a folder for each value of ``rule``. All
        rows stay readable as ``checked/<name>``, and are returned."""
        path = self.paths[f"checked/{name}"]
        df.write.partitionBy(rule).mode("append").parquet(path)
        return self.store.spark.read.schema(df.schema).parquet(path)

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.store.root}/quarantine/{name}/{self.tag}"
        df.write.parquet(path)
        self.paths[f"quarantine/{name}"] = path
        return self.store.spark.read.parquet(path)

    def commit(self) -> int:
        rows = [(n, p, self.version, self.batch_id, self.max_seq) for n, p in self.paths.items()]
        record = self.store.spark.createDataFrame(rows, COMMIT_SCHEMA)
        record.coalesce(1).write.json(f"{self.store.root}/_commits/{self.tag}")
        self.store.commits().extend(rows)
        return self.version
