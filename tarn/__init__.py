"""Load relational tables into a two-layer data lake with Spark.

Bronze stores every ingested version of a row; Silver stores the current rows for each key.
"""

from tarn.spec import TableSpec
from tarn.storage.lake import Lake
from tarn.tables import ADDRESS, CUSTOMER, CUSTOMER_ADDRESS, TABLES

__all__ = ["ADDRESS", "CUSTOMER", "CUSTOMER_ADDRESS", "TABLES", "Lake", "TableSpec"]
