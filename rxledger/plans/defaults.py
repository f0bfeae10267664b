"""Default plan parameters: dates relative to today and a separate output directory per run."""

from datetime import date, timedelta

from pyspark.sql import SparkSession

from rxledger.functions.dates import Period
from rxledger.operators.customers.features import HORIZON_DAYS
from rxledger.session import new_scratch_path
from rxledger.sources.store import Store

DEFAULT_REPLAY_BATCHES = 3


def resolve_date(day: date | None) -> date:
    """Return `day`, defaulting to the current date."""
    return day or date.today()


def resolve_period(start: date | None, end: date | None) -> Period:
    """Build a period; `end` defaults to today at 00:00 and `start` to 1 January of `end`'s year."""
    end = resolve_date(end)
    return Period(start or date(end.year, 1, 1), end)


def resolve_cutoff(cutoff: date | None) -> date:
    """Return `cutoff`, defaulting to the latest date with a complete customer label window."""
    return cutoff or date.today() - timedelta(HORIZON_DAYS)


def get_output_store(spark: SparkSession, out_dir: str | None) -> Store:
    """Return the store at `out_dir`, defaulting to a new one in the shared directory."""
    return Store(spark, out_dir or new_scratch_path(spark, "output"))
