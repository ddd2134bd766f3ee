"""Case-insensitive full-text search over entries. Terms match whole words or phrases."""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    contains,
    count_if,
    lit,
    lower,
    octet_length,
    replace,
    struct,
    trim,
    when,
)

from rosterflow.functions.text import spaced_words
from rosterflow.operators.columns import with_columns_once
from rosterflow.operators.ordering import Descending
from rosterflow.operators.running import running_row_number, with_running
from rosterflow.storage.scratch import materialize

# Searchable fields and their relevance weights.
FIELD_WEIGHTS = {"title": 3, "summary": 2, "content": 1}
# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
SATURATION, LENGTH_PENALTY = 1.2, 0.75


def _normalize_term(term: str) -> Column:
    """Normalize a search term to match the output format of :func:`spaced_words`."""
    if not any(character.isalpha() or character.isdecimal() for character in term):
        raise ValueError(f"{term!r} holds no word")
    return concat(lit(" "), trim(spaced_words(lit(term))), lit(" "))


def _count_occurrences(column: str, substring: Column) -> Column:
    return (
        (octet_length(column) - octet_length(replace(column, substring)))
        / octet_length(substring)
    ).cast("bigint")


def search_text(
    entries: DataFrame, terms: Sequence[str], exclude: Sequence[str] = ()
) -> DataFrame:
    """Return entries that contain all ``terms`` and none of ``exclude``, with per-term counts in ``hits``.

    Phrases do not match across fields.
    """
    # Prefilter by substring, which eliminates most rows at a fraction of the cost of tokenizing.
    for word in (
        word
        for term in terms
        if term.isascii()
        for word in re.findall("[a-z0-9]+", term.lower())
    ):
        entries = entries.filter(lower(concat_ws(" ", *FIELD_WEIGHTS)).contains(word))
    tokenized = with_columns_once(
        entries, _words=concat_ws("|", *map(spaced_words, FIELD_WEIGHTS))
    )
    for term in terms:
        tokenized = tokenized.filter(contains("_words", _normalize_term(term)))
    for term in exclude:
        tokenized = tokenized.filter(~contains("_words", _normalize_term(term)))
    return tokenized.withColumn(
        "hits",
        array(*(_count_occurrences("_words", _normalize_term(term)) for term in terms)),
    ).drop("_words")


def rank_by_relevance(
    entries: DataFrame, terms: Sequence[str], weights: Mapping[str, int] = FIELD_WEIGHTS
) -> DataFrame:
    """Rank entries that match any term by descending BM25F ``score``, numbered in ``result_no``.

    Scoring combines inverse document frequency, term frequency saturation and length normalization
    (Robertson, Zaragoza and Taylor, 2004). The text is scanned once; later steps use the materialized counts.
    """
    if not terms:
        raise ValueError("a query needs at least one term")
    tokenized = with_columns_once(
        entries, **{f"_{field}": spaced_words(field) for field in weights}
    )

    def weighted_count(substring: Column) -> Column:
        return sum(
            weight * _count_occurrences(f"_{field}", substring)
            for field, weight in weights.items()
        )

    # Each field has one more separator than it has words.
    doc_length = weighted_count(lit("  ")) - sum(weights.values())
    term_freqs = {
        f"frequency_{i}": weighted_count(_normalize_term(term))
        for i, term in enumerate(terms)
    }
    with_counts = with_columns_once(tokenized, length=doc_length, **term_freqs)
    matched_terms = sum((col(name) > 0).cast("int") for name in term_freqs)
    entry = when(matched_terms > 0, struct("entry_id", "kind", "title")).alias("entry")
    doc_freqs = {name: count_if(col(name) > 0) for name in term_freqs}
    counts = materialize(
        with_counts.select(entry, "length", *term_freqs),
        "term-counts",
        words=F.sum("length"),
        **doc_freqs,
    )

    avg_doc_length = (counts.metrics["words"] or 1) / (counts.size or 1)
    length_norm = SATURATION * (
        1 - LENGTH_PENALTY + LENGTH_PENALTY * col("length") / avg_doc_length
    )
    idf = {
        name: math.log((counts.size + 1) / (counts.metrics[name] + 0.5))
        for name in term_freqs
    }
    score = sum(
        idf[name] * (SATURATION + 1) * col(name) / (col(name) + length_norm)
        for name in term_freqs
    )
    scored = counts.rows.filter(col("entry").isNotNull()).select(
        "entry.*",
        matched_terms.alias("matched_terms"),
        F.round(score, 6).alias("score"),
    )
    return with_running(
        scored, [], [Descending("score"), "entry_id"], result_no=running_row_number()
    )
