"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the cumulative size of
its queue up to and including that document, divided by the source's target. The queues are merged by finish time and
truncated at the budget, so the target proportions hold for every prefix of the mix as well as for the whole.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    xxhash64,
)

from rosterflow.functions.arrays import typed_literal
from rosterflow.llm.corpus import with_surrogate_key
from rosterflow.operators.ordering import require_positive
from rosterflow.operators.running import running_row_number, running_sum, with_running
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"


class Mix(NamedTuple):
    """Result of :func:`mix_sources`.

    ``rows`` contains each input row once per time it is sampled. ``schedule`` is ``(place, doc_id, source,
    epoch, size, finish)``, where ``place`` is the 1-based position in read order. ``shares`` has one row per
    document, sampled or not: ``(doc_id, source, size, source_size, target, copies)``.
    """

    rows: DataFrame
    schedule: DataFrame
    shares: DataFrame


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources").rows
    weight_idx = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(
        typed_literal([float(weight) for weight in weights], "array<double>"),
        weight_idx,
    )
    return with_running(sources, [], ["source"], place=running_row_number()).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Sample ``budget_share`` times the corpus word count, allocated across sources by ``(source, weight)``.

    Each document is sampled at most ``max_epochs`` times. A source's shortfall is redistributed to the others by
    weight; if all are exhausted, the mix is smaller than the budget. The mix never exceeds the budget, and each source
    falls short of its target by less than one document. The same seed gives the same mix regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight contribute nothing, and duplicate weight rows
    are summed. Null or blank texts have size 0 and are queued normally. Long texts are never split or truncated. Ties
    in finish time are broken by source. Duplicate rows and rows with null ids are separate documents. Other columns
    pass through to ``rows`` regardless of name, and empty input returns an empty mix.
    """
    require_positive(max_epochs=max_epochs)
    keyed_docs = with_surrogate_key(docs)
    word_count = regexp_count("text", lit(_WORD)).cast("bigint").alias("size")
    with_size = keyed_docs.select(
        "key", "doc_id", "row.source", _source_join_key("row.source"), word_count
    )
    sizes = materialize(with_size, "sizes", total=F.sum("size"))
    budget = budget_share * (sizes.metrics["total"] or 0)
    with_targets = lookup(
        sizes.rows,
        _allocate_source_targets(sizes.rows, weights, budget, max_epochs),
        ["queue"],
    )

    schedule = _build_schedule(
        with_targets.filter(col("target") > 0), budget, max_epochs, seed
    )
    copy_counts = schedule.groupBy("key").agg(count("*").alias("copies"))
    shares = with_targets.join(copy_counts, "key", "left").fillna(0, ["copies"])
    return Mix(
        rows=keyed_docs.join(schedule.select("key"), "key").select("row.*"),
        schedule=schedule.drop("key"),
        shares=shares.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        ),
    )


def _source_join_key(source_col: str) -> Column:
    """Build a null-safe join key from the source name. The null source sorts last."""
    return coalesce(concat(lit("+"), source_col), lit("-")).alias("queue")


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute ``(queue, source_size, target)`` by water-filling, with ``target = min(capacity, level * weight)``.

    Sources are exhausted in order of capacity per unit weight. For each source, assuming that all earlier ones are
    exhausted gives a lower bound on the level. The bound is exact for the first source that is not exhausted.
    """
    weight_sums = weights.groupBy(_source_join_key("source")).agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    with_weights = source_sizes.join(
        weight_sums.filter(col("weight") > 0), "queue", "left"
    )
    sources = materialize(with_weights, "source-sizes", weight=F.sum("weight"))
    capacity = max_epochs * col("source_size")
    weight = col("weight")

    active = sources.rows.filter(weight.isNotNull()).withColumn(
        "dry_at", capacity / weight
    )
    totals = with_running(
        active,
        [],
        ["dry_at", "queue"],
        supplied=running_sum(capacity),
        weighed=running_sum(weight),
    )
    remaining_weight = greatest(
        lit(sources.metrics["weight"]) - col("weighed") + weight, weight
    )
    level = (
        totals.agg(
            F.max((budget - col("supplied") + capacity) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    target = least(capacity.cast("double"), coalesce(level * weight, lit(0.0)))
    return sources.rows.select("queue", "source_size", target.alias("target"))


def _build_schedule(
    docs: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    copies = docs.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    shuffled = materialize(
        copies.withColumn("draw", xxhash64(lit(seed), "epoch", "key")), "copies"
    ).rows
    queued = with_running(
        shuffled, ["queue"], ["epoch", "draw"], served=running_sum("size")
    )
    finish_times = materialize(
        queued.withColumn("finish", col("served") / col("target")), "finish-times"
    ).rows
    merged = with_running(
        finish_times,
        [],
        ["finish", "queue", "epoch", "draw"],
        place=running_row_number(),
        spent=running_sum("size"),
    )
    selected = merged.filter(col("spent") <= budget)
    return materialize(
        selected.select("key", "place", "doc_id", "source", "epoch", "size", "finish"),
        "mix",
    ).rows
