"""Surplus-food redistribution analytics on Spark.

Load, profile, clean and validate the providers, receivers, food_listings and claims tables,
search listings, report on supply, demand, claim outcomes and waste, and apply batches of
inserts, updates and cascading deletes, all as DataFrame jobs.
"""

from .session import build_session, work_root
from .sources.tables import Tables, read_table, read_tables

__all__ = ["Tables", "build_session", "read_table", "read_tables", "work_root"]
