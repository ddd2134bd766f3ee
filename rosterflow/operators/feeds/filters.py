"""Filters and views for feed queries. Filters are plain predicates, so they compose and push down to the scan."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_, or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, lower

from rosterflow.functions.arrays import any_match, find_first_position
from rosterflow.functions.times import timestamp_literal

# Columns selected by each named view; None selects all columns.
VIEWS = {
    "base": ("entry_id", "kind", "title", "etag", "published", "updated"),
    "full": None,
}
# Ordinal facets and their levels, from lowest to highest.
LEVELS = {
    "video.safe_level": ("none", "moderate", "strict"),
    "viewability": ("none", "partial", "full"),
}
TRAILING_DAYS = {"today": 1, "this_week": 7, "this_month": 30}


class Category(NamedTuple):
    """A category term to match, optionally restricted to one scheme."""

    term: str
    scheme: str | None = None

    def is_listed(self) -> Column:
        """Return whether an entry has this category. The result is never null."""
        if self.scheme is None:
            return any_match("categories", lambda cat: cat["term"] == self.term)
        return any_match(
            "categories",
            lambda cat: (cat["term"] == self.term) & (cat["scheme"] == self.scheme),
        )


def project_view(entries: DataFrame, view: str) -> DataFrame:
    """Select the columns of one of the named ``VIEWS``."""
    if view not in VIEWS:
        raise ValueError(f"unknown view {view!r}; choose from {tuple(VIEWS)}")
    return entries.select(*VIEWS[view]) if VIEWS[view] else entries


def in_time_range(field: str, start: datetime | None, end: datetime | None) -> Column:
    """Return whether ``field`` is in ``[start, end)``. The range is half-open so adjacent ranges do not overlap."""
    from_start = col(field) >= timestamp_literal(start) if start else lit(True)
    return from_start & (col(field) < timestamp_literal(end)) if end else from_start


def filter_time_range(
    entries: DataFrame, field: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Keep entries whose ``field`` is in ``[start, end)``. Pass None to leave a side unbounded."""
    return entries.filter(in_time_range(field, start, end))


def in_period(field: str, period: str, now: datetime) -> Column:
    """Return whether ``field`` falls in ``period``: a ``TRAILING_DAYS`` key, "future" or "all_time"."""
    bounds = {
        name: (now - timedelta(days), now) for name, days in TRAILING_DAYS.items()
    }
    bounds |= {"all_time": (None, None), "future": (now, None)}
    if period not in bounds:
        raise ValueError(f"unknown period {period!r}; choose from {tuple(bounds)}")
    return in_time_range(field, *bounds[period])


def filter_period(
    entries: DataFrame, period: str, now: datetime, field: str = "published"
) -> DataFrame:
    """Keep entries whose ``field`` falls in the named period."""
    return entries.filter(in_period(field, period, now))


def filter_categories(
    entries: DataFrame,
    all_of: Sequence[Category] = (),
    any_of: Sequence[Category] = (),
    none_of: Sequence[Category] = (),
) -> DataFrame:
    """Keep entries with every category in ``all_of``, at least one in ``any_of`` (if given) and none in ``none_of``."""
    conditions = [category.is_listed() for category in all_of] + [
        ~category.is_listed() for category in none_of
    ]
    if any_of:
        conditions.append(reduce(or_, (category.is_listed() for category in any_of)))
    return entries.filter(reduce(and_, conditions, lit(True)))


def filter_authors(entries: DataFrame, authors: Collection[str]) -> DataFrame:
    """Filter by author name or email, case-insensitively, adding the first match's position as ``author_no``."""
    targets = [author.lower() for author in authors]
    pos = find_first_position(
        "authors",
        lambda a: lower(a["name"]).isin(targets) | lower(a["email"]).isin(targets),
    )
    return entries.withColumn("author_no", pos).filter(col("author_no") > 0)


def filter_title(entries: DataFrame, title: str, exact: bool = False) -> DataFrame:
    """Keep entries whose title contains ``title``, or equals it if ``exact`` is set. Matching is case-sensitive."""
    return entries.filter(
        col("title") == title if exact else col("title").contains(title)
    )


def has_facets(
    equals: Mapping[str, Any] | None = None,
    contains: Mapping[str, Any] | None = None,
    at_least: Mapping[str, str] | None = None,
    at_most: Mapping[str, str] | None = None,
) -> Column:
    """Build a predicate that ANDs equality checks, array membership checks and inclusive bounds on ``LEVELS``."""
    conditions = [col(field) == value for field, value in (equals or {}).items()]
    conditions += [
        array_contains(field, value) for field, value in (contains or {}).items()
    ]
    for facet, level in (at_least or {}).items():
        min_index = _level_index(facet, level)
        conditions.append(col(facet).isin(*LEVELS[facet][min_index:]))
    for facet, level in (at_most or {}).items():
        max_index = _level_index(facet, level)
        conditions.append(col(facet).isin(*LEVELS[facet][: max_index + 1]))
    return reduce(and_, conditions, lit(True))


def _level_index(facet: str, level: str) -> int:
    if level not in LEVELS.get(facet, ()):
        raise ValueError(
            f"{level!r} is no level of {facet}; the ordered facets are {LEVELS}"
        )
    return LEVELS[facet].index(level)


def filter_facets(entries: DataFrame, **predicates_by_kind: Column) -> DataFrame:
    """Keep entries matching the :func:`has_facets` predicate for their kind. Kinds without a predicate are dropped."""
    return entries.filter(
        reduce(
            or_,
            ((col("kind") == kind) & pred for kind, pred in predicates_by_kind.items()),
            lit(False),
        )
    )
