"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a context tree built from the bytes of its training texts. A byte is encoded in the longest context
in which it has been observed, after an escape from every longer one. Escapes use method C, and bytes that a longer
context could have encoded are excluded from the shorter one. The statistics are frozen after training, so a text's
code length is an exact sum over its bytes. The predicted language is the one with the shortest code length.

A small model is broadcast in full. A large one stays in a table: only the costs of its frequent n-grams are broadcast,
and the rest are looked up with a join. Both strategies produce the same code lengths.

An n-gram (``gram``) is a byte and its preceding context, packed into one big-endian integer.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    inline,
    lit,
    log2,
    map_from_entries,
    shiftright,
    struct,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from rosterflow.llm.corpus import with_surrogate_key, sanitize_text
from rosterflow.llm.texts import TextBuffer, list_column, slice_text_batches
from rosterflow.llm.vectors import sliding_uint64
from rosterflow.operators.ordering import Descending
from rosterflow.operators.running import running_row_number, with_running
from rosterflow.operators.skew import lookup
from rosterflow.storage.scratch import materialize

UNDETERMINED = "und"
# This byte never occurs in UTF-8, so it is safe to use as padding before the start of a text.
_START_PADDING_BYTE = 0xFF
_SLICE_BYTES = 1 << 20
# Maximum number of n-grams in memory at once. Only a text that fills a slice on its own spans multiple tiles.
TILE = _SLICE_BYTES + (1 << 16)
# Maximum number of costs (one per n-gram and language) to broadcast for a large model.
MAX_BROADCAST_COSTS = 1 << 22


class LanguageModel(NamedTuple):
    """Per-language counts of n-grams of ``order + 1`` bytes, stored as ``{language: (grams, counts)}``.

    For a large model, ``counts`` holds only the frequent n-grams and ``tree`` is a table with the full statistics.
    """

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]
    languages: list[str]
    tree: DataFrame | None = None


def fit_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 1_000_000
) -> LanguageModel:
    """Fit a model with contexts of up to ``order`` bytes (1 to 6) on all texts with a non-null ``lang``.

    No counts are discarded. ``max_grams`` only limits how many are collected to the driver, ranked by relative
    frequency within their language, and does not affect results. Duplicate rows are counted each time they occur.
    Languages with no text are omitted from the model.
    """
    if not 1 <= order <= 6:
        raise ValueError(f"order must be 1 to 6, not {order}")
    labelled = docs.where(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram bigint, uses bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")), "grams"
    )
    if counts.size <= max_grams:
        by_language = _collect_ngram_counts(counts.rows)
        return LanguageModel(order, by_language, sorted(by_language))
    languages = sorted(
        row.lang for row in counts.rows.select("lang").distinct().collect()
    )
    tree = materialize(_build_context_table(counts.rows, order), "context-tree").rows
    return LanguageModel(
        order,
        _collect_ngram_counts(_select_top_ngrams(counts.rows, max_grams)),
        languages,
        tree,
    )


def _collect_ngram_counts(
    counts: DataFrame,
) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    counts_pdf = counts.toArrow().to_pandas()
    return {
        lang: (rows["gram"].to_numpy(), rows["uses"].to_numpy())
        for lang, rows in counts_pdf.groupby("lang")
    }


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Select the top n-grams by relative frequency within their language, ranking in parallel, not in one task."""
    with_totals = lookup(
        counts, counts.groupBy("lang").agg(F.sum("uses").alias("total")), ["lang"]
    )
    shares = materialize(
        with_totals.withColumn("share", col("uses") / col("total")), "gram-shares"
    ).rows
    ranked = with_running(
        shares, [], [Descending("share"), "lang", "gram"], place=running_row_number()
    )
    return ranked.where(col("place") <= max_grams).select(*counts.columns)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, language, score, bits)``: the predicted language, its posterior and its code length.

    Predictions depend only on the text, which is never truncated, and assume a uniform prior over languages. Ties go
    to the first language in code point order. Texts that are null, empty or contain no letters get ``und`` with score 0
    and null bits, as do all texts if the model has no languages. Each input row produces one output row, including
    duplicates and rows with a null id. Other columns are ignored regardless of name, and empty input returns no rows.
    """
    return _predict_languages(docs, model).select("row.doc_id", "guess.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all in the model) with at least ``min_score``."""
    is_allowed = col("guess.language").isin(
        *(model.languages if languages is None else languages)
    )
    return (
        _predict_languages(docs, model)
        .where(is_allowed & (col("guess.score") >= min_score))
        .select("row.*")
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    if model.tree is not None:
        return _predict_languages_by_join(docs, model)
    trees = {
        lang: _build_context_tree(*model.counts[lang], model.order)
        for lang in model.languages
    }
    predict = partial(
        _predict_batch,
        trees=docs.sparkSession.sparkContext.broadcast(trees),
        order=model.order,
    )

    @arrow_udf("struct<language: string, score: double, bits: double>")
    def identify(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        rows = pa.record_batch({"text": texts, "has_letter": has_letter})
        return pa.concat_arrays(
            [predict(batch) for batch in slice_text_batches([rows], _SLICE_BYTES)]
        )

    # Marked nondeterministic only to stop Spark from evaluating the UDF twice when its result is filtered.
    prediction = identify.asNondeterministic()(
        sanitize_text(), sanitize_text().rlike(r"\p{L}")
    )
    return docs.select(struct("*").alias("row"), prediction.alias("guess"))


def _iter_ngram_tiles(
    column: pa.Array, order: int
) -> Iterator[tuple[pa.Array, slice, np.ndarray]]:
    """Yield each tile's n-grams (one per byte, including padding), its row slice and its texts' start offsets."""
    texts = TextBuffer(column, bytes([_START_PADDING_BYTE]) * order)
    padded = np.concatenate([np.full(order, _START_PADDING_BYTE, np.uint8), texts.data])
    for offset in range(0, len(texts.data), TILE):
        grams = sliding_uint64(padded[offset : offset + TILE + order])[:-order].view(
            ">u8"
        ) >> 8 * (7 - order)
        row_slice = slice(
            texts.owners(offset), texts.owners(offset + len(grams) - 1) + 1
        )
        yield pa.array(grams.view(np.int64)), row_slice, np.maximum(
            texts.starts[row_slice] - offset, 0
        )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    by_language = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for batch in slice_text_batches(by_language, _SLICE_BYTES):
        for tile, _, _ in _iter_ngram_tiles(batch["text"], order):
            grams, counts = (
                column.to_numpy() for column in tile.value_counts().flatten()
            )
            is_text = grams & 0xFF != _START_PADDING_BYTE
            lang = pa.repeat(batch["lang"][0], is_text.sum())
            yield pa.record_batch(
                {"lang": lang, "gram": grams[is_text], "uses": counts[is_text]}
            )


def _build_context_tree(
    grams: np.ndarray, uses: np.ndarray, order: int
) -> list[tuple[np.ndarray, ...]]:
    """Build ``(sorted n-grams, n-gram bits, contexts, escape bits)`` for each context length from 0 to ``order``.

    Escaping a context also excludes its bytes from the next shorter context, which scales up all remaining
    probabilities there by the same factor. The escape bits include this exclusion adjustment.
    """
    levels, lower_order = [], None
    for length in range(order + 1):
        level_grams, inverse = np.unique(
            _last_bytes(grams, length + 1), return_inverse=True
        )
        counts = np.bincount(inverse, uses)
        contexts, context_idx, n_symbols = np.unique(
            level_grams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + n_symbols
        if lower_order is None:
            excluded = n_symbols / 256
        else:
            lower_grams, lower_probs = lower_order
            suffix_idx = np.searchsorted(lower_grams, _last_bytes(level_grams, length))
            excluded = np.bincount(context_idx, lower_probs[suffix_idx])
        lower_order = level_grams, counts / totals[context_idx]
        levels.append(
            (
                level_grams,
                -np.log2(lower_order[1]),
                contexts,
                -np.log2(n_symbols / totals / (1 - excluded)),
            )
        )
    return levels


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & ((1 << 8 * count) - 1)


def _code_lengths(tree: list[tuple[np.ndarray, ...]], grams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte. Padding costs 0 bits."""
    bits = np.zeros(len(grams))
    pending = np.flatnonzero(grams & 0xFF != _START_PADDING_BYTE)
    for length, (known_grams, gram_bits, contexts, escape_bits) in reversed(
        list(enumerate(tree))
    ):
        suffixes = _last_bytes(grams[pending], length + 1)
        idx = np.searchsorted(known_grams[:-1], suffixes)
        matched = known_grams[idx] == suffixes
        bits[pending[matched]] += gram_bits[idx[matched]]
        pending = pending[~matched]
        escaped_contexts = suffixes[~matched] >> 8
        idx = np.searchsorted(contexts[:-1], escaped_contexts)
        bits[pending] += np.where(
            contexts[idx] == escaped_contexts, escape_bits[idx], 0
        )
    bits[pending] += 8
    return bits


def _predict_batch(
    rows: pa.RecordBatch, trees: Broadcast, order: int
) -> pa.StructArray:
    labels = [*trees.value, UNDETERMINED]
    bits = np.zeros((max(len(trees.value), 1), len(rows)))
    for tile, row_slice, starts in _iter_ngram_tiles(rows["text"], order):
        encoded = tile.dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        for lang_idx, tree in enumerate(trees.value.values()):
            bits[lang_idx, row_slice] += np.add.reduceat(
                _code_lengths(tree, unique_grams)[inverse], starts
            )

    is_undetermined = ~rows["has_letter"].to_numpy(zero_copy_only=False) | (
        not trees.value
    )
    min_bits = bits.min(axis=0)
    return pa.StructArray.from_arrays(
        [
            pa.array(labels).take(
                np.where(is_undetermined, len(labels) - 1, bits.argmin(axis=0))
            ),
            np.where(is_undetermined, 0.0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
            pa.array(min_bits, mask=is_undetermined),
        ],
        ["language", "score", "bits"],
    )


def _ngram_suffix(count: int) -> Column:
    return col("gram").bitwiseAND((1 << 8 * count) - 1)


def _build_context_table(counts: DataFrame, order: int) -> DataFrame:
    """Build all languages' context trees as ``(length, gram, context, bits)``, with ``bits`` a map keyed by language.

    This is the DataFrame equivalent of :func:`_build_context_tree`. Each row has either an n-gram or a context. Within
    a language, at most 256 n-grams share a context or a next shorter suffix.
    """
    parts, lower_order = [], None
    for length in range(order + 1):
        level = (
            counts.groupBy("lang", _ngram_suffix(length + 1).alias("gram"))
            .agg(F.sum("uses").alias("uses"))
            .withColumns(
                {"context": shiftright("gram", 8), "suffix": _ngram_suffix(length)}
            )
            .withColumn(
                "total",
                F.sum(col("uses") + 1).over(Window.partitionBy("lang", "context")),
            )
        )
        if lower_order is None:
            symbols, excluded = level, F.count("*") / 256
        else:
            symbols = level.join(lower_order, ["lang", "suffix"])
            excluded = F.sum("shorter.uses") / F.max("shorter.total")
        escape_bits = -log2(F.count("*") / F.max("total") / (1 - excluded))
        contexts = symbols.groupBy("lang", "context").agg(escape_bits.alias("bits"))
        grams = level.withColumn("bits", -log2(col("uses") / col("total")))
        bits_by_lang = map_from_entries(collect_list(struct("lang", "bits"))).alias(
            "bits"
        )
        for df, key in (grams, "gram"), (contexts, "context"):
            parts.append(
                df.groupBy(key).agg(bits_by_lang).withColumn("length", lit(length))
            )
        lower_order = level.select(
            "lang",
            col("gram").alias("suffix"),
            struct("uses", "total").alias("shorter"),
        )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _compute_ngram_costs(grams: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(gram, bits)``: the per-language cost of the last byte of each distinct n-gram, seen or unseen."""

    def cost_with_backoff(lang: Column, lower_order_bits: Column) -> Column:
        backoff_bits = zeroifnull(try_element_at("leaving", lang)) + lower_order_bits
        return coalesce(try_element_at("coded", lang), backoff_bits)

    unique_grams = materialize(grams.select("gram").distinct(), "sought-grams").rows
    costs = None
    for length in range(model.order + 1):
        level = model.tree.where(col("length") == length)
        gram_costs = level.where(col("gram").isNotNull()).select(
            "gram", col("bits").alias("coded")
        )
        escape_costs = level.where(col("context").isNotNull()).select(
            "context", col("bits").alias("leaving")
        )
        suffixes = (
            unique_grams.select(_ngram_suffix(length + 1).alias("gram"))
            .distinct()
            .withColumns(
                {"context": shiftright("gram", 8), "suffix": _ngram_suffix(length)}
            )
            .join(gram_costs, "gram", "left")
            .join(escape_costs, "context", "left")
        )
        if costs is None:
            suffixes = suffixes.withColumn(
                "shorter", array_repeat(lit(8.0), len(model.languages))
            )
        else:
            suffixes = suffixes.join(costs.toDF("suffix", "shorter"), "suffix", "left")
        costs = suffixes.select(
            "gram",
            zip_with(lit(model.languages), "shorter", cost_with_backoff).alias("bits"),
        )
    return costs


def _collect_frequent_ngram_costs(
    model: LanguageModel,
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the most frequent n-grams, sorted, and a cost matrix with one row per language, each ending in a 0."""
    n_langs = len(model.languages)
    top = [
        grams[np.argsort(-counts)[: MAX_BROADCAST_COSTS // n_langs**2]]
        for grams, counts in model.counts.values()
    ]
    frequent = pa.table({"gram": np.concatenate([np.empty(0, np.int64), *top])})
    costs = (
        _compute_ngram_costs(model.tree.sparkSession.createDataFrame(frequent), model)
        .toArrow()
        .sort_by("gram")
    )
    bits = pc.list_flatten(costs["bits"]).to_numpy().reshape(-1, n_langs)
    return costs["gram"].to_numpy(), np.vstack([bits, np.zeros(n_langs)]).T.copy()


def _score_frequent_ngrams(
    batches: Iterator[pa.RecordBatch], costs: Broadcast, order: int
) -> Iterator[pa.RecordBatch]:
    """For each text in each tile, yield the total bits of its frequent n-grams and the counts of its ``rare`` ones."""
    frequent, costs_by_lang = costs.value
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for tile, row_slice, starts in _iter_ngram_tiles(batch["text"], order):
            encoded = tile.dictionary_encode()
            unique_grams, inverse = (
                encoded.dictionary.to_numpy(),
                encoded.indices.to_numpy().astype(np.intp),
            )
            idx = np.searchsorted(frequent, unique_grams)
            is_frequent = np.append(frequent, -1)[idx] == unique_grams
            idx[~is_frequent] = -1
            bits = np.column_stack(
                [np.add.reduceat(row[idx][inverse], starts) for row in costs_by_lang]
            )

            rare_offsets = np.flatnonzero(
                (~is_frequent & (unique_grams & 0xFF != _START_PADDING_BYTE))[inverse]
            )
            text_idx = np.searchsorted(starts, rare_offsets, "right") - 1
            pairs, counts = np.unique(
                text_idx * len(unique_grams) + inverse[rare_offsets], return_counts=True
            )
            rare = pa.StructArray.from_arrays(
                [unique_grams[pairs % len(unique_grams)], counts], ["gram", "uses"]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"][row_slice],
                    "has_letter": batch["has_letter"][row_slice],
                    "bits": list_column(
                        bits.ravel(), np.full(len(starts), len(costs_by_lang))
                    ),
                    "rare": list_column(
                        rare,
                        np.bincount(pairs // len(unique_grams), minlength=len(starts)),
                    ),
                }
            )


def _predict_languages_by_join(docs: DataFrame, model: LanguageModel) -> DataFrame:
    keyed_docs = with_surrogate_key(docs)
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_ngram_costs(model)
    )
    texts = keyed_docs.select(
        "key", "text", col("text").rlike(r"\p{L}").alias("has_letter")
    )
    schema = "key bigint, has_letter boolean, bits array<double>, rare array<struct<gram: bigint, uses: bigint>>"
    score_batches = partial(
        _score_frequent_ngrams, costs=broadcast_costs, order=model.order
    )
    partial_scores = materialize(
        texts.mapInArrow(score_batches, schema), "coded-texts"
    ).rows

    rare_grams = partial_scores.select("key", "has_letter", inline("rare"))
    rare_costs = lookup(
        rare_grams,
        materialize(_compute_ngram_costs(rare_grams, model), "gram-costs").rows,
        ["gram"],
    )
    terms = (
        partial_scores.drop("rare")
        .withColumn("uses", lit(1))
        .unionByName(rare_costs.drop("gram"))
    )
    sums = array(
        *(F.sum(col("uses") * col("bits")[i]) for i in range(len(model.languages)))
    )
    totals = (
        terms.groupBy("key", "has_letter")
        .agg(sums.alias("bits"))
        .withColumn("shortest", array_min("bits"))
    )

    has_letter = col("has_letter")
    min_bits = col("shortest")
    best_lang = element_at(
        lit(model.languages), array_position("bits", min_bits).cast("int")
    )
    normalizer = aggregate(
        "bits", lit(0.0), lambda acc, bits: acc + F.pow(2.0, min_bits - bits)
    )
    prediction = struct(
        when(has_letter, best_lang).otherwise(UNDETERMINED).alias("language"),
        when(has_letter, 1 / normalizer).otherwise(0.0).alias("score"),
        when(has_letter, min_bits).alias("bits"),
    )
    return keyed_docs.join(
        totals.select("key", prediction.alias("guess")), "key"
    ).select("row", "guess")
