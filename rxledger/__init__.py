"""Sales, stock and customer analytics for batch-tracked medicines, on Apache Spark."""

from rxledger.session import build_session
from rxledger.sources.store import Store
from rxledger.sources.tables import Tables

__all__ = ["Store", "Tables", "build_session"]
