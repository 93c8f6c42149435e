"""Bronze, silver and gold data jobs on stock Apache Spark."""

from smeltery.session import build_session
from smeltery.storage.warehouse import Schema, Warehouse

__all__ = ["Schema", "Warehouse", "build_session"]
