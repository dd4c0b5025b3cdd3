"""Extract the main text of web pages using content paths selected by per-host voting.

A single page is unreliable: its article may be shorter than the boilerplate next to it. Pages from
the same host share templates, so each page votes for the tag-and-class path of its best container,
and the winning paths are then used to extract text from all of that host's pages.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from searoom.functions.planning import broadcast_if_small
from searoom.llm.frames import unique_column_name, map_texts
from searoom.llm.html_outline import Outline
from searoom.sources.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]+)"
)


def select_host_content_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Return the content ``paths`` for each ``host`` (a hostname hash), by descending vote count.

    A path needs at least ``min_votes`` and ``min_share`` of its host's votes, so a host can have
    several templates but no more than ``1 / min_share``. Votes are aggregated before the shuffle.
    """

    def find_best_paths(htmls: pa.Array) -> tuple[list[int | None]]:
        containers = (Outline(html).best() for html in htmls.to_pylist())
        return ([container.path if container else None for container in containers],)

    path = map_texts("html", lambda: find_best_paths, "path long")["path"]
    vote_counts = pages.groupBy(_host_hash().alias("host"), path.alias("path")).count()
    vote_counts = materialize(vote_counts, "votes").dropna()
    host_totals = vote_counts.groupBy("host").agg(F.sum("count").alias("total"))
    ranked = sort_array(collect_list(struct("count", "path")), asc=False)
    return (
        vote_counts.filter(f"count >= {min_votes}")
        .join(host_totals, "host")
        .filter(col("count") >= min_share * col("total"))
        .groupBy("host")
        .agg(ranked["path"].alias("paths"))
    )


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Extract the main content of each full ``html`` page into ``text``, replacing it if present.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments
    are removed. Character references are decoded, whitespace within a block collapses to one space,
    and blocks are joined by a blank line. ``content_paths`` defaults to
    ``select_host_content_paths(pages)``.

    A page without a usable ``url``, or without any of its host's paths, falls back to its own best
    container. Null, empty or textless ``html`` produces an empty string. All rows are preserved,
    and duplicate rows each cast a vote. Ties between containers resolve to the first.
    """
    if content_paths is None:
        content_paths = materialize(select_host_content_paths(pages), "paths")

    def extract_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, paths in batches:
            rows = zip(htmls, paths.to_pylist(), strict=True)
            texts = [
                Outline(html.as_py()).text(host_paths or [])
                for html, host_paths in rows
            ]
            yield pa.array(texts, pa.string())

    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    paths_by_host = broadcast_if_small(
        content_paths.select("host", "paths").toDF(host_col, paths_col)
    )
    return (
        pages.join(paths_by_host, _salted_host_key() == col(host_col), "left")
        .withColumn("text", arrow_udf(extract_texts, StringType())("html", paths_col))
        .drop(host_col, paths_col)
    )


def _host_hash() -> Column:
    hostname = lower(regexp_extract("url", _HOST_PATTERN, 1))
    return when(hostname != "", xxhash64(hostname))


def _salted_host_key() -> Column:
    """Return the host join key, salting null hosts (which never match) to avoid partition skew."""
    return coalesce(_host_hash(), xxhash64(lit(0), "html"))
