"""Find related videos based on shared signals.

A *signal* is a tag, a category, or a user who favorited a video or rated it highly. Signals are weighted by inverse
document frequency (IDF), and the similarity score of two videos is the sum of the weights of their shared signals.

A full self-join on signal would be quadratic, so candidates come from sorted neighbourhood blocking. The videos with a
signal are sorted by a weighted MinHash of their other signals, which tends to put similar videos close together, and
each is scored against its neighbours. This applies to every signal regardless of its frequency. Scores are exact; only
candidate selection is approximate.

Candidate pairs outnumber videos about 100 to 1, so the stages that process them size their partitions by row count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    inline,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from rosterflow.operators.changes import union_all
from rosterflow.operators.feeds.media import (
    latest_valid_ratings,
    tag_rows,
    video_ratings,
)
from rosterflow.operators.ordering import Descending, require_positive, top_per_key
from rosterflow.operators.running import running_row_number, with_running
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import freeing_shuffle_files, materialize

# Minimum rating that counts as a like.
MIN_LIKE_RATING = 4
# Approximate maximum number of candidate pairs, or candidate signals, per task.
ROWS_PER_TASK = 1_000_000
# A video's signals are hash-bucketed into lists of roughly this maximum length.
SIGNALS_PER_LIST = 32
# Weights are fixed-point integers (millionths), so sums do not depend on aggregation order.
_SCALE = 1_000_000
# Number of signals in a video's MinHash sketch.
_SKETCH_SIZE = 6


def video_signals(videos: DataFrame, activities: DataFrame) -> DataFrame:
    """Return ``(video_id, signal, views)`` per distinct video and signal, ignoring activity on unknown videos."""
    tags = tag_rows(videos).selectExpr(
        "entry_id AS video_id", "'tag:' || lower(tag) AS signal"
    )
    terms = videos.select("entry_id", explode("categories.term").alias("term")).filter(
        col("term") != ""
    )
    categories = terms.selectExpr(
        "entry_id AS video_id", "'category:' || lower(term) AS signal"
    )
    likes = (
        latest_valid_ratings(video_ratings(activities))
        .filter(col("rating") >= MIN_LIKE_RATING)
        .select("video_id", "rater")
    )
    favorites = activities.filter(col("activity.type") == "video_favorited").select(
        "activity.video_id", "owner"
    )
    fans = likes.union(favorites).selectExpr("video_id", "'fan:' || rater AS signal")
    view_counts = videos.selectExpr("entry_id AS video_id", "video.views")
    return union_all(tags, categories, fans).distinct().join(view_counts, "video_id")


def signal_weights(signals: DataFrame, catalog_size: int) -> DataFrame:
    """Return IDF weights as ``(signal, weight)`` for signals shared by at least two videos."""
    weight = F.round(log1p(catalog_size / col("count")) * _SCALE).cast("bigint")
    return (
        signals.groupBy("signal")
        .count()
        .filter(col("count") > 1)
        .select("signal", weight.alias("weight"))
    )


def related_by_signals(signals: DataFrame, size: int, orders: int = 3) -> DataFrame:
    """Return the top ``size`` related videos for each video, with ``place_no``, ``score`` and ``shared_signals``.

    Ties go to the video with more views. A video's candidates are its ``size`` neighbours on either side in ``orders``
    MinHash orderings for each of its signals. Increasing ``orders`` improves recall at a proportional cost.
    """
    require_positive(size=size, orders=orders)
    signals = materialize(
        signals.withColumn("signal", xxhash64("signal")), "video-signals"
    ).rows
    signal_counts = signals.groupBy("video_id", "views").agg(
        count("*").alias("signals")
    )
    # Number videos in tie-break order so candidates can be ranked without their IDs and view counts.
    videos = materialize(
        with_running(
            signal_counts,
            [],
            [Descending("views"), "video_id"],
            video=running_row_number(),
        ),
        "videos",
    )
    weighted = lookup(
        signals, signal_weights(signals, videos.size), ["signal"], "inner"
    )
    numbered = lookup(weighted, videos.rows.drop("views"), ["video_id"], like=signals)
    id_hash = xxhash64("video_id").alias("name")
    indexed_signals = materialize(
        numbered.select("video", id_hash, "signals", "signal", "weight"), "held-signals"
    ).rows

    with freeing_shuffle_files(signals.sparkSession):
        pairs = materialize(
            _candidate_pairs(indexed_signals, size, orders),
            "candidates",
            signals=F.sum("signals"),
        )
        overlaps = materialize(
            _signal_overlaps(
                pairs.rows, indexed_signals, pairs.metrics["signals"] or 0
            ),
            "overlaps",
        )
    top_pairs = _top_pairs_per_video(overlaps.rows, size, 2 * overlaps.size)
    id_lookup = videos.rows.select("video", "video_id")
    with_ids = top_pairs.join(id_lookup, "video").join(
        id_lookup.toDF("other", "related_id"), "other"
    )
    return with_ids.select(
        "video_id", "place_no", "related_id", "score", "shared_signals"
    )


def _repartition_for_workload(
    rows: DataFrame, estimated_rows: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for a stage that processes ``estimated_rows`` rows in total."""
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(-(-estimated_rows // ROWS_PER_TASK), min_partitions), *keys
    )


def _partitioned_join(
    rows: DataFrame, build_side: DataFrame, estimated_rows: int, *keys: str
) -> DataFrame:
    """Join ``rows`` to ``build_side`` with a shuffle hash join.

    The build side must have a bounded number of rows per key and not be much larger than ``estimated_rows``.
    """
    return _repartition_for_workload(rows, estimated_rows, *keys).join(
        _repartition_for_workload(build_side, estimated_rows, *keys).hint(
            "shuffle_hash"
        ),
        list(keys),
    )


def _list_count(signals: Column) -> Column:
    return ceil(signals / SIGNALS_PER_LIST)


def _candidate_pairs(
    indexed_signals: DataFrame, max_distance: int, orders: int
) -> DataFrame:
    """Return distinct ``(video, other)`` pairs at most ``max_distance`` positions apart in any ordering.

    ``video`` is the one with fewer signals. ``signals`` is its signal count, and ``lists`` is the number of signal
    buckets in ``other``.
    """
    replicated = indexed_signals.withColumn(
        "order", explode(sequence(lit(1), lit(orders)))
    )
    uniform = (shiftrightunsigned(xxhash64("order", "signal"), 12) + 0.5) / float(
        1 << 52
    )
    hashed = replicated.withColumn("draw", -log(uniform) / col("weight"))
    min_hashes = top_per_key(
        hashed, ["video", "order"], ["draw"], _SKETCH_SIZE, "draw_no"
    )
    sketches = min_hashes.groupBy("video", "order").agg(
        sort_array(collect_list("draw")).alias("sketch")
    )
    sort_keys = {
        "sketch": array_remove("sketch", col("draw")),
        "lot": xxhash64("order", "name"),
    }
    with_sketches = (
        lookup(hashed, sketches, ["video", "order"])
        .withColumns(sort_keys)
        .drop("weight", "draw")
    )
    materialized = materialize(with_sketches, "sketches").rows
    ranked = with_running(
        materialized, ["order", "signal"], ["sketch", "lot"], place=running_row_number()
    )

    # Split each ordering into blocks of ``max_distance`` rows and join each block only to itself and the previous one.
    block = floor(col("place") / max_distance)
    video_key = struct("signals", "video")
    positions = materialize(
        ranked.select("order", "signal", "place", video_key.alias("holder")), "line-ups"
    )
    left = positions.rows.withColumn("block", explode(array(block, block + 1)))
    right = positions.rows.withColumn("block", block).withColumnsRenamed(
        {"place": "later_place", "holder": "later"}
    )
    is_neighbour = (col("later_place") - col("place")).between(1, max_distance)
    estimated_rows = positions.size * max_distance
    neighbours = _partitioned_join(
        left, right, estimated_rows, "order", "signal", "block"
    ).filter(is_neighbour)
    canonical = neighbours.selectExpr(
        "least(holder, later) AS fewer", "greatest(holder, later) AS more"
    )
    pairs = canonical.select(
        "fewer.*",
        canonical.more.video.alias("other"),
        _list_count(canonical.more.signals).alias("lists"),
    )
    return _repartition_for_workload(pairs, estimated_rows, "video", "other").distinct()


def _signal_overlaps(
    pairs: DataFrame, indexed_signals: DataFrame, estimated_rows: int
) -> DataFrame:
    """Return the total ``weight`` and ``count`` of each pair's shared signals, in one row per bucket with a match.

    The signals of ``video`` are looked up in ``other``, so the larger signal set is never fully exploded.
    """
    bucketed = indexed_signals.withColumn(
        "list_no", pmod("signal", _list_count(col("signals")))
    )
    buckets = bucketed.groupBy("video", "list_no").agg(
        collect_list(struct("signal", "weight")).alias("list")
    )
    buckets = materialize(buckets, "signal-lists").rows

    # Probe only the buckets of the other video that could match, sending each just the signals that hash to it.
    probes = _partitioned_join(
        pairs,
        buckets.selectExpr("video", "list.signal AS asked"),
        estimated_rows,
        "video",
    )
    bucket_ids = array_distinct(
        transform("asked", lambda signal: pmod(signal, "lists"))
    )
    probe_signals = F.filter(
        "asked", lambda signal: pmod(signal, "lists") == col("list_no")
    )
    probes = probes.withColumn("list_no", explode(bucket_ids)).withColumn(
        "asked", probe_signals
    )
    joined = _partitioned_join(
        probes,
        buckets.withColumnRenamed("video", "other"),
        estimated_rows,
        "other",
        "list_no",
    )
    shared = (
        joined.withColumn("asked", explode_outer("asked"))
        .select("*", inline("list"))
        .filter("signal = asked")
    )
    totals = shared.groupBy("other", "list_no", "lists", "video").agg(
        F.sum("weight").alias("weight"), count("*").alias("count")
    )
    return totals.drop("list_no")


def _top_pairs_per_video(
    overlaps: DataFrame, size: int, estimated_rows: int
) -> DataFrame:
    """Return the top ``size`` pairs per video, considering both directions of each pair.

    Ranking has two stages: within salted groups (one salt value per signal bucket), then across each video's groups.
    """
    both_directions = expr(
        "array(struct(video, other), struct(other AS video, video AS other))"
    )
    candidates = overlaps.select(inline(both_directions), "weight", "count", "lists")
    salted = _repartition_for_workload(
        candidates.withColumn("heat", pmod("other", "lists")),
        estimated_rows,
        "video",
        "heat",
    )
    scored = salted.groupBy("video", "heat", "other").agg(
        (F.sum("weight") / _SCALE).alias("score"),
        F.sum("count").alias("shared_signals"),
    )
    order = [Descending("score"), "other"]
    top_per_salt = top_per_key(scored, ["video", "heat"], order, size, "place_no")
    return top_per_key(top_per_salt, ["video"], order, size, "place_no")
