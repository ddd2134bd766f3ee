"""Change log statistics for tuning the sync schedule, batch size and lookback."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    unix_micros,
    when,
)

from rosterflow.functions.times import timestamp_literal, utc_date
from rosterflow.operators.running import OrderedGroups, preceding_max
from rosterflow.operators.skew import lookup
from rosterflow.operators.sync.extract import contact_log
from rosterflow.operators.sync.id_map import usable_mappings

# 2**15 HyperLogLog buckets give a standard error of about 0.6%.
_SKETCH_BITS = 15


def find_late_rows(change_log: DataFrame, lookback: timedelta) -> DataFrame:
    """Return late-arriving contact log rows, whose timestamp was at or before the watermark on arrival.

    ``caught`` indicates whether the row falls within the ``lookback`` window before the watermark.
    """
    log_rows = contact_log(change_log).filter(col("modified_at").isNotNull())
    with_watermark = OrderedGroups(log_rows, [], ["log_id"]).with_running(
        log_rows.distinct(), mark=preceding_max("modified_at")
    )
    late_rows = with_watermark.filter("modified_at <= mark")
    with_delay = late_rows.withColumn(
        "delay_seconds",
        expr("(unix_micros(mark) - unix_micros(modified_at)) div 1000000"),
    )
    return with_delay.withColumn(
        "caught", col("delay_seconds") < lookback.total_seconds()
    )


def estimate_changed_contacts(change_log: DataFrame) -> DataFrame:
    """Estimate the distinct contacts changed on each UTC date and in its trailing seven-day window.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for the weekly counts.
    """
    log_rows = contact_log(change_log).filter(col("modified_at").isNotNull())
    sketch = hll_sketch_agg("contact_id", _SKETCH_BITS).alias("sketch")
    daily_sketches = log_rows.groupBy(utc_date("modified_at").alias("day")).agg(sketch)
    exploded = daily_sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    estimates = exploded.groupBy(date_add("day", "age").alias("log_date")).agg(
        F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
            "contacts_day"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("contacts_week"),
    )
    return estimates.filter(col("contacts_day").isNotNull())


def estimate_lag(
    id_map: DataFrame, change_log: DataFrame, now: datetime, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of sync lag, the age in seconds of each synced contact's oldest unsent change."""
    synced = usable_mappings(id_map).select("contact_id", "synced_at")
    unsent = lookup(contact_log(change_log), synced, ["contact_id"], "inner").filter(
        "modified_at > synced_at"
    )
    lag = (
        unix_micros(timestamp_literal(now)) - unix_micros(F.min("modified_at"))
    ) / 1_000_000
    lags = unsent.groupBy("contact_id").agg(lag.alias("lag"))
    quantiles = percentile_approx(
        "lag", [percentile / 100 for percentile in percentiles]
    )
    summary = lags.agg(
        count("*").alias("waiting"), quantiles.alias("lag_seconds")
    ).filter("waiting > 0")
    rows = summary.select(
        inline(arrays_zip(lit(list(percentiles)).alias("percent"), "lag_seconds")),
        "waiting",
    )
    return rows.select("percent", "waiting", "lag_seconds")


def find_frequently_changed_contacts(
    change_log: DataFrame, support_denominator: int
) -> DataFrame:
    """Return row counts for contacts that account for at least ``1 / support_denominator`` of the contact log.

    A frequent-items sketch selects a bounded set of candidates and a second scan counts them, so neither pass
    shuffles one row per contact.
    """
    log_rows = contact_log(change_log)
    candidate_ids = log_rows.freqItems(
        ["contact_id"], 0.5 / support_denominator
    ).first()[0]
    group_key = when(col("contact_id").isin(candidate_ids), col("contact_id")).alias(
        "contact_id"
    )
    counts = log_rows.groupBy(group_key).agg(count("*").alias("estimated_rows"))
    candidate_counts = collect_list(struct("contact_id", "estimated_rows")).alias(
        "suspects"
    )
    totals = counts.agg(
        candidate_counts, F.sum("estimated_rows").alias("total_rows")
    ).select(inline("suspects"), "total_rows")
    return totals.filter(
        col("contact_id").isNotNull()
        & (col("estimated_rows") * support_denominator >= col("total_rows"))
    )
