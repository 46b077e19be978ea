"""Run individual searches by compiling criteria into a predicate that Spark pushes down to the scan."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, least, lit, lower, when

from clickwake.functions.conditions import CONDITION_SLOTS, NO_URLS, TERM_FIELDS
from clickwake.functions.text import ASCII_SPACE, format_array, parse_strict_int
from clickwake.functions.tokens import NUMERIC_FIELDS
from clickwake.operators.parsing import parse_raw_clicks
from clickwake.schemas import CLICK_FIELDS

# Number of hits or report entries displayed per page.
PAGE_SIZE = 100


@dataclass(frozen=True)
class Criteria:
    """Search criteria. A click must satisfy every constraint that is set; a null field satisfies none.

    Bounds are inclusive; a missing or blank bound is unbounded. Times are compared as strings and do not wrap
    at midnight. A field matches if it contains any of its terms as a literal substring. Null, empty and
    duplicate terms are dropped.
    """

    start_time: str | None = None
    end_time: str | None = None
    user_ids: Sequence[str] = ()
    keywords: Sequence[str] = ()
    urls: Sequence[str] = ()
    min_rank: int | None = None
    max_rank: int | None = None
    min_ordinal: int | None = None
    max_ordinal: int | None = None
    first_day: date | None = None
    last_day: date | None = None
    exact_users: bool = False
    ignore_case: bool = False

    def __post_init__(self) -> None:
        for name in ("start_time", "end_time"):
            if not (getattr(self, name) or "").strip(ASCII_SPACE):
                object.__setattr__(self, name, None)
        for name in TERM_FIELDS:
            terms = getattr(self, name) or ()
            if isinstance(terms, str):
                raise TypeError(f"{name} must be a list of terms, not one string")
            object.__setattr__(
                self, name, tuple(sorted({term for term in terms if term}))
            )

    @classmethod
    def from_period(cls, text: str) -> Self:
        """Parse criteria from a ``start|end`` string."""
        return cls(*text.split("|")[:2])

    @classmethod
    def from_condition(cls, text: str) -> Self:
        """Parse criteria from a ``start|end+users+keywords+urls`` string."""
        slots = text.split("+")
        if len(slots) > CONDITION_SLOTS:
            raise ValueError(
                f"a condition has at most {CONDITION_SLOTS} slots, but {text!r} has {len(slots)}"
            )
        period = cls.from_period(slots[0])
        terms = {name: slot.split("|") for name, slot in zip(TERM_FIELDS, slots[1:])}
        if terms.get("urls") == [NO_URLS]:
            del terms["urls"]
        return cls(period.start_time, period.end_time, **terms)

    def fingerprint(self) -> str:
        """Return a stable hash of the normalized criteria."""
        return hashlib.sha256(
            json.dumps(asdict(self), sort_keys=True, default=str).encode()
        ).hexdigest()

    def predicate(self) -> Column:
        """Build the filter predicate that selects matching clicks."""
        constraints = [
            *_build_range_predicates("log_date", self.first_day, self.last_day),
            *_build_range_predicates("visit_time", self.start_time, self.end_time),
            *_build_range_predicates("result_rank", self.min_rank, self.max_rank),
            *_build_range_predicates("ordinal", self.min_ordinal, self.max_ordinal),
        ]
        for name, field in TERM_FIELDS.items():
            if terms := self._terms(name):
                text = self._fold(col(field))
                exact_match = self.exact_users and name == "user_ids"
                constraints.append(
                    text.isin(terms) if exact_match else _contains_any(text, terms)
                )
        return reduce(and_, constraints, lit(True))

    def may_match(self, line: Column) -> Column:
        """Build a prefilter for raw lines. It has no false negatives and is much cheaper than splitting the line."""
        term_lists = filter(None, map(self._terms, TERM_FIELDS))
        return reduce(
            and_,
            (_contains_any(self._fold(line), terms) for terms in term_lists),
            lit(True),
        )

    def _terms(self, name: str) -> list[Column]:
        return [self._fold(lit(term)) for term in getattr(self, name)]

    def _fold(self, text: Column) -> Column:
        return lower(text) if self.ignore_case else text


def search(log: DataFrame, criteria: Criteria) -> DataFrame:
    """Filter the log to the clicks that match the criteria."""
    return log.filter(criteria.predicate())


def search_lines(lines: DataFrame, criteria: Criteria) -> DataFrame:
    """Parse matching raw lines into their six fields and ``rendered``.

    Malformed numbers become null and fail any range filter.
    """
    if criteria.first_day or criteria.last_day:
        raise ValueError(
            "raw lines hold no date; search the folders of the days that you want"
        )
    clicks = parse_raw_clicks(lines.filter(criteria.may_match(col("line"))))
    return search(
        clicks.withColumns(
            {name: parse_strict_int(col(name)) for name in NUMERIC_FIELDS}
        ),
        criteria,
    )


def search_several(log: DataFrame, searches: Mapping[str, Criteria]) -> DataFrame:
    """Run a small set of searches in one filtered scan, returning one row per ``search_id`` and matching click."""
    predicates = {
        search_id: criteria.predicate() for search_id, criteria in searches.items()
    }
    labels = explode(
        array(
            *(when(predicate, search_id) for search_id, predicate in predicates.items())
        )
    )
    labelled = log.filter(_any(list(predicates.values()))).select(
        labels.alias("search_id"), "*"
    )
    return labelled.filter(col("search_id").isNotNull())


def with_rendering(clicks: DataFrame) -> DataFrame:
    """Add a ``rendered`` column with the six click fields formatted for the console."""
    return clicks.withColumn(
        "rendered",
        format_array(array(*(col(name).cast("string") for name in CLICK_FIELDS))),
    )


def build_page_count_columns(total: Column, n: int = PAGE_SIZE) -> list[Column]:
    """Build the ``total``, ``shown`` and ``truncated`` columns for a page size of ``n``."""
    return [
        total.alias("total"),
        least(total, lit(n)).alias("shown"),
        (total > n).alias("truncated"),
    ]


def count_matches(hits: DataFrame, n: int = PAGE_SIZE) -> DataFrame:
    """Return one row with the total hit count, the number shown and whether the results are truncated."""
    return hits.agg(*build_page_count_columns(count("*"), n))


def _build_range_predicates(
    field: str, low: str | int | date | None, high: str | int | date | None
) -> list[Column]:
    lower_predicates = [] if low is None else [col(field) >= low]
    return lower_predicates + ([] if high is None else [col(field) <= high])


def _contains_any(text: Column, terms: Sequence[Column]) -> Column:
    return _any([text.contains(term) for term in terms])


def _any(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree; chaining thousands would overflow the planner's stack."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return _any(conditions[:middle]) | _any(conditions[middle:])
