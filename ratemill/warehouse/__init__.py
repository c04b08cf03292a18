"""Storage for results: layered Parquet tables and scratch space on shared storage."""

from ratemill.warehouse.store import Warehouse
from ratemill.warehouse.table import Table

__all__ = ["Table", "Warehouse"]
