"""Ad-hoc read-only SQL over the four tables, with named parameters.

Parameters are bound by Spark (``:name`` markers), never pasted into the text, so values
cannot change the statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import Tables


def run_query(spark: SparkSession, t: Tables, sql: str, params: dict | None = None) -> DataFrame:
    """Run one query over the tables, registered as views of their names.

    The text runs as a subquery. Statements that write, however they begin, are not queries and
    fail to parse there, before anything is run.
    """
    t.register_views()
    return spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)", args=params or {})
