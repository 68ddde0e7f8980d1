"""Reading the stored text tables, and keeping intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surplus_analytics.session import new_run_folder
from surplus_analytics.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored text table, with whatever columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder of the shared work folder and read it back.

    Cuts the lineage, so that a lost executor costs a reread and not the steps before.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """A fixed share of the rows for each number below ``folds``, by the crc32 of the id as text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds
