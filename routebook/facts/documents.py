"""Select the source documents of a fact and share scans across multiple facts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_date

from routebook.dates import RunDates
from routebook.functions.clock import timestamp_ntz_literal
from routebook.operators.documents import prefilter_by_headers
from routebook.operators.grouping import union_all
from routebook.operators.lookups import enrich, having
from routebook.operators.sizing import can_broadcast_keys
from routebook.parallel import run_in_parallel
from routebook.scratch import materialized
from routebook.sources import Sources


def filter_by_doc_type(df: DataFrame, *doc_types: str) -> DataFrame:
    return df.filter(col("doc_type").isin(*doc_types))


class Documents:
    """Selection criteria for the document headers that a fact reads.

    By default, selects headers of ``doc_types`` whose ``dated_by`` column falls on the days being
    loaded; ``due`` overrides that date predicate. ``descendants`` lists their descendant document
    types, child first, which are included regardless of their own date. With ``before_cutoff``,
    documents that arrived after the run was scheduled are deferred to the next run. If
    ``line_columns`` lists every line column read, the line scan may be shared with other selectors.
    """

    def __init__(
        self,
        *doc_types: str,
        dated_by: str = "doc_date",
        due: Callable[[RunDates], Column] | None = None,
        descendants: Sequence[str] = (),
        before_cutoff: bool = False,
        line_columns: Sequence[str] = (),
    ) -> None:
        self.doc_types = doc_types
        self.dated_by = dated_by
        self.descendants = descendants
        self._due = due or (lambda run: run.days.covers(dated_by))
        self._before_cutoff = before_cutoff
        self.line_columns = line_columns

    def condition(self, run: RunDates) -> Column:
        """Return a predicate matching the headers to load in this run."""
        return (
            col("doc_type").isin(*self.doc_types) & self._due(run) & self._arrived(run)
        )

    def candidates(self, run: RunDates) -> Column:
        """Return a predicate matching the headers to load and any header of a descendant type."""
        return self.condition(run) | col("doc_type").isin(list(self.descendants))

    def generations(self, src: Sources, run: RunDates) -> list[DataFrame]:
        """Return selected headers with ``business_date``, then a DataFrame per descendant type."""
        root_headers = src.doc_headers.filter(self.condition(run))
        levels = [root_headers.withColumn("business_date", to_date(self.dated_by))]
        for doc_type in self.descendants:
            candidates = src.headers(doc_type).filter(self._arrived(run))
            prefiltered = prefilter_by_headers(candidates, levels[-1], by="parent_id")
            levels.append(
                enrich(prefiltered, having(levels[-1], {"parent_id": "header_id"}))
            )
        return levels

    def _arrived(self, run: RunDates) -> Column:
        return (
            col("loaded_at") < timestamp_ntz_literal(run.cutoff)
            if self._before_cutoff
            else lit(True)
        )


def fetch_candidates(
    src: Sources, selectors: Iterable[Documents], run: RunDates
) -> dict[Documents, Sources]:
    """Map each selector to sources whose candidate headers are materialized in one shared scan.

    Intended for lists that are rebuilt from months of documents. Most descendants are needed
    anyway, so all are materialized, whereas ``fetch_in_shared_scan`` would rescan to filter them.
    Selectors that declare ``line_columns`` also share one scan of the lines.
    """
    selectors = list(selectors)
    if not selectors:
        return {}
    doc_types = sorted(
        {
            doc_type
            for selector in selectors
            for doc_type in (*selector.doc_types, *selector.descendants)
        }
    )
    is_candidate = reduce(or_, (selector.candidates(run) for selector in selectors))
    candidate_headers = materialized(
        src.headers(*doc_types).filter(is_candidate), "doc_type"
    )
    src = src.replacing(doc_headers=candidate_headers)
    line_selectors = [selector for selector in selectors if selector.line_columns]
    return dict.fromkeys(selectors, src) | dict.fromkeys(
        line_selectors, _fetch_lines(src, line_selectors, run)
    )


def _fetch_lines(
    src: Sources, selectors: Sequence[Documents], run: RunDates
) -> Sources:
    """Materialize lines only if several selectors read them and the scan can filter them."""
    if len(selectors) < 2:
        return src
    headers = src.doc_headers.filter(
        reduce(or_, (selector.candidates(run) for selector in selectors))
    )
    if not can_broadcast_keys(src.spark, headers.count()):
        return src
    columns = {"instance", "header_id"}.union(
        *(selector.line_columns for selector in selectors)
    )
    return src.replacing(
        doc_lines=materialized(src.lines_of(headers).select(sorted(columns)))
    )


def fetch_in_shared_scan(
    src: Sources, requests: Iterable[tuple[Documents, RunDates]]
) -> dict[tuple[Documents, RunDates], Sources]:
    """Map each request to sources prefiltered to a small superset of the headers it needs.

    One day is a small fraction of all headers. Materializing it in the scratch folder replaces
    about thirty scans with one. Only descendants of selected documents are materialized.
    Lines are not materialized: each fact reads only the line types and columns it uses.
    """
    requests = list(dict.fromkeys(requests))
    if not requests:
        return {}
    is_selected = reduce(or_, (selector.condition(run) for selector, run in requests))
    # Sort by doc_type so that a scan for one document type can skip the others.
    shared_headers = (
        src.doc_headers.filter(is_selected)
        .hint("rebalance")
        .sortWithinPartitions("doc_type")
    )
    shared_headers = materialized(shared_headers)

    def build_sources(selector: Documents, run: RunDates) -> Sources:
        if not selector.descendants:
            return src.replacing(doc_headers=shared_headers)
        root_headers = shared_headers.filter(selector.condition(run))
        candidate_src = src.replacing(
            doc_headers=root_headers.unionByName(src.headers(*selector.descendants))
        )
        descendants = materialized(
            union_all(selector.generations(candidate_src, run)[1:]).hint("rebalance")
        )
        return src.replacing(doc_headers=root_headers.unionByName(descendants))

    return dict(
        zip(
            requests,
            run_in_parallel(
                src.spark, [partial(build_sources, *request) for request in requests]
            ),
        )
    )
