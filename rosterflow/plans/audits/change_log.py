"""Change log reports for sizing and scheduling the sync."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.sync import log_stats
from rosterflow.plans.defaults import NOW
from rosterflow.sources.tables import read_table, read_tables


def late_log_rows(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """List late-arriving contact changes that a run could have missed, and whether the lookback window covers them."""
    return log_stats.find_late_rows(read_table(spark, data_dir, "change_log"), lookback)


def changed_contacts_daily_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many contacts a daily run and a weekly run would have enqueued on each date."""
    return log_stats.estimate_changed_contacts(
        read_table(spark, data_dir, "change_log")
    )


def sync_lag_quantiles(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
) -> DataFrame:
    """Estimate sync lag percentiles, in seconds, for synced contacts with pending changes."""
    return log_stats.estimate_lag(
        *read_tables(spark, data_dir, "id_map", "change_log"), now, percentiles
    )


def busy_contacts_estimate(
    spark: SparkSession, data_dir: str, support_denominator: int = 100
) -> DataFrame:
    """Find contacts with at least ``1 / support_denominator`` of the log rows, which tend to be resent on every run."""
    return log_stats.find_frequently_changed_contacts(
        read_table(spark, data_dir, "change_log"), support_denominator
    )
