"""Reading the stored tables.

Tables are Parquet, one per name, read with their declared schema so that a file with a
drifted layout fails instead of silently changing types. Reads are lazy: Catalyst prunes
columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table by its declared raw schema."""
    return spark.read.schema(S.RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """The four working tables as one bundle.

    ``claims_by_food`` may hold the claims already counted per food_id (see
    ``operators.analyses.claim_counts_by_food``), written once and shared by every report of
    a run instead of re-reading the claims each time. Replacing any table drops it.
    """

    providers: DataFrame
    receivers: DataFrame
    food_listings: DataFrame
    claims: DataFrame
    claims_by_food: DataFrame | None = None

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **changed: DataFrame) -> Tables:
        return Tables(**{n: changed.get(n, self.get(n)) for n in S.CORE_TABLES})

    def with_claims_by_food(self, counts: DataFrame) -> Tables:
        return Tables(*(self.get(n) for n in S.CORE_TABLES), claims_by_food=counts)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(n, self.get(n)) for n in S.CORE_TABLES]

    def register_views(self) -> None:
        """Expose each table as a temporary view of the same name, for SQL."""
        for name, df in self.items():
            df.createOrReplaceTempView(name)


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(*(read_table(spark, data_dir, n) for n in S.CORE_TABLES))


def read_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, S.ALLOWED_VALUES)


def allowed_values_frame(spark: SparkSession, lists: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """The allowed-value lists as a (column_name, value) DataFrame, for callers with no
    allowed_values table."""
    lists = lists or S.DEFAULT_ALLOWED_VALUES
    rows = [(col, v) for col, values in lists.items() for v in values]
    return spark.createDataFrame(rows, "column_name STRING, value STRING")
