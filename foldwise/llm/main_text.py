"""Extract main text by diffing each page against its nearest neighbours on the same site.

Pages with adjacent URLs share a template. Only line hashes go through the sort that finds
neighbours, and it is range-partitioned, so even a host with a third of all pages spans many tasks.
The HTML is compressed and shuffled once for the join with its neighbours' hashes.

Duplicate pages reveal nothing about the template, so runs of duplicates of any length are skipped.
"""

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.batches import Columns, map_batches
from foldwise.llm.differencing import (
    extract_article_lines,
    has_same_article,
    hash_lines,
    encode_line_roles,
)
from foldwise.llm.frames import array_literal, sort_with_rank, null_to_empty, stage
from foldwise.llm.html_lines import ParsedPage, read_page
from foldwise.operators.joins import lookup
from foldwise.runtime import spread

WINDOW_PAGES = 32
# Matches scheme, user, host, port and path. Only the host is required.
_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#]*)([^#]*)"


def _hash_page_batch(batch: pa.RecordBatch) -> Columns:
    line_hashes, roles = [], []
    for page in map(read_page, batch["html"].to_pylist()):
        line_hashes.append(hash_lines(page))
        roles.append(encode_line_roles(page))
    return {"lines": line_hashes, "roles": roles}


def _linked(batch: pa.RecordBatch) -> Columns:
    """Check whether each page's article is duplicated in the previous page, and vice versa."""
    pairs = batch.select(["lines", "roles", "prior_lines", "prior_roles"])
    columns = (column.to_numpy(zero_copy_only=False) for column in pairs.columns)
    backward_matches, forward_matches = np.zeros((2, len(batch)), bool)
    for row, pair in enumerate(zip(*columns, strict=True)):
        if pair[-1] is not None:
            lines, roles, prior_lines, prior_roles = (
                values.tolist() for values in pair
            )
            backward_matches[row] = has_same_article(lines, roles, prior_lines)
            forward_matches[row] = has_same_article(prior_lines, prior_roles, lines)
    return {"back": backward_matches, "forth": forward_matches}


def _compress_html_batch(batch: pa.RecordBatch) -> Columns:
    return {
        "packed": [zlib.compress(markup.as_buffer(), 1) for markup in batch["html"]]
    }


def _select_nearest_neighbours(
    page: ParsedPage, candidates: list[dict]
) -> Iterator[list[int]]:
    """Yield the nearest neighbour on each side, preferring the next one if it is a duplicate."""
    for is_after in (False, True):
        side_hashes = [
            other["lines"] for other in candidates if other["is_after"] == is_after
        ]
        if len(side_hashes) > 1 and has_same_article(
            hash_lines(page), encode_line_roles(page), side_hashes[0]
        ):
            del side_hashes[0]
        yield from side_hashes[:1]


def _extract_article_batch(batch: pa.RecordBatch) -> Columns:
    pages = (
        read_page(zlib.decompress(compressed).decode())
        for compressed in batch["packed"].to_pylist()
    )
    articles = [
        extract_article_lines(
            page, list(_select_nearest_neighbours(page, candidates or []))
        )
        for page, candidates in zip(pages, batch["neighbours"].to_pylist(), strict=True)
    ]
    return {
        "text": ["\n".join(lines) for lines, _ in articles],
        "n_shared_lines": [n_removed for _, n_removed in articles],
    }


def _flag_adjacent_duplicates(ranked: DataFrame) -> DataFrame:
    """Flag whether each page duplicates its predecessor (``back``) or vice versa (``forth``)."""
    # Replicate each window's last page into the next window so that lag works across the boundary.
    window_ids = F.expr(
        f"sequence(rank div {WINDOW_PAGES}, (rank + 1) div {WINDOW_PAGES})"
    )
    window_spec = Window.partitionBy("window", "host").orderBy("rank")
    lag_columns = {
        f"prior_{name}": F.lag(name).over(window_spec)
        for name in ("page", "lines", "roles")
    }
    pairs = (
        ranked.select(
            "page",
            "host",
            "rank",
            "lines",
            "roles",
            F.explode(window_ids).alias("window"),
        )
        .withColumns(lag_columns)
        .filter(f"window = rank div {WINDOW_PAGES}")
        .withColumn("is_repeat", F.expr("page <=> prior_page"))
    )
    schema = "page long, host string, rank long, is_repeat boolean, back boolean, forth boolean"
    return stage(map_batches(pairs, _linked, schema))


def _find_ranks_outside_runs(duplicate_flags: DataFrame) -> DataFrame:
    """For each ``page``, return the ``rank`` of the pages just outside its run of duplicates.

    Duplicate matching is asymmetric, so an abridged copy may skip a full copy only to reach another
    abridged one. Such a page also gets the first page past all matches in either direction.

    Runs are resolved within equal-sized rank slices; only each slice's boundaries are collected.
    """
    n_pages = duplicate_flags.count()
    n_slices = int(
        duplicate_flags.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sliced = duplicate_flags.selectExpr(
        "*",
        f"int(rank div {n_pages // n_slices + 1}) AS slice",
        "IF(back, NULL, rank - 1) AS before",
        "IF(back OR forth, NULL, rank - 1) AS far_before",
        "IF(forth, NULL, rank) AS after",
        "IF(back OR forth, NULL, rank) AS far_after",
    )
    before_cols = ("before", "far_before")
    after_cols = ("after", "far_after")
    boundary_aggs = [F.max(n).alias(n) for n in before_cols] + [
        F.min(n).alias(n) for n in after_cols
    ]
    slice_bounds = sliced.groupBy("slice").agg(*boundary_aggs).collect()

    def find_nearest_rank(name: str) -> Column:
        rank_by_slice = {
            row.slice: row[name] for row in slice_bounds if row[name] is not None
        }
        slice_window = Window.partitionBy("slice")
        start = Window.unboundedPreceding
        if name in before_cols:
            local_rank = F.max(name).over(
                slice_window.orderBy("rank").rowsBetween(start, 0)
            )
            fallback_ranks = list(
                accumulate((rank_by_slice.get(n - 1, -1) for n in range(n_slices)), max)
            )
        else:
            local_rank = F.min(name).over(
                slice_window.orderBy(F.desc("rank")).rowsBetween(start, -1)
            )
            following = (rank_by_slice.get(n, n_pages) for n in range(n_slices, 0, -1))
            fallback_ranks = list(accumulate(following, min))[::-1]
        return F.coalesce(
            local_rank, F.get(array_literal(fallback_ranks, "long"), "slice")
        ).alias(name)

    boundary_cols = before_cols + after_cols
    return (
        sliced.select(
            "page", "host", "rank", "is_repeat", *map(find_nearest_rank, boundary_cols)
        )
        .filter("NOT is_repeat")
        .withColumn("other", F.explode(F.array_distinct(F.array(*boundary_cols))))
        .selectExpr("page", "host", "other AS rank", "other - rank AS steps")
    )


def _collect_neighbour_hashes(pages: DataFrame) -> DataFrame:
    """Collect line hashes of same-host pages around each page's duplicate run, nearest first."""
    pages_with_host = pages.select(
        "page",
        F.lower(F.regexp_extract("url", _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract("url", _URL_PATTERN, 2).alias("path"),
        "html",
    ).filter("host != ''")
    schema = "page long, host string, path string, lines array<int>, roles array<int>"
    ranked = sort_with_rank(
        stage(map_batches(pages_with_host, _hash_page_batch, schema)),
        ["host", "path", "page"],
    )

    neighbour_ranks = _find_ranks_outside_runs(_flag_adjacent_duplicates(ranked))
    hashes = ranked.select("host", "rank", "lines")
    neighbour = F.expr("struct(abs(steps) AS distance, steps > 0 AS is_after, lines)")
    return (
        lookup(neighbour_ranks, hashes, ["host", "rank"], "inner")
        .groupBy("page")
        .agg(F.sort_array(F.collect_list(neighbour)).alias("neighbours"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, article ``text`` and ``n_shared_lines`` removed for each row.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in page order. Adjacent duplicates are skipped when selecting a page's neighbours.

    A page with no URL, or the only page on its host, is extracted from its markup alone. Null HTML
    yields empty text. Repeated rows each get the same text, and empty input yields an empty result.
    Other columns are ignored. Very long pages are parsed in full and aligned in linear memory.
    """
    rows = pages.select(pages["page_id"].cast("long"), "url", null_to_empty("html"))
    keyed = spread(rows.withColumn("page", F.xxhash64(*rows.columns)), "page")
    compressed = map_batches(
        keyed,
        _compress_html_batch,
        "page long, page_id long, url string, packed binary",
    )
    with_neighbours = compressed.join(_collect_neighbour_hashes(keyed), "page", "left")
    schema = "page_id long, url string, text string, n_shared_lines long"
    return map_batches(with_neighbours, _extract_article_batch, schema)
