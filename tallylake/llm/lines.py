"""Remove boilerplate: lines that appear on too large a fraction of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.functions import ColumnOrName, as_column
from tallylake.llm.runtime import (
    broadcast_if_small,
    discard,
    prepare_for_skew_join,
    materialize,
    unwrap_row,
    wrap_row,
)

_WHITESPACE = " \t\v\f\r"
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without user info or port, or null if it has no host."""
    return F.nullif(
        F.lower(F.regexp_extract(as_column(url), _HOST_PATTERN, 1)), F.lit("")
    )


def _hash_page_lines(docs: DataFrame) -> DataFrame:
    """Return each site's distinct pages with an array of line hashes. Blank lines map to null."""

    def hash_line(line: Column) -> Column:
        content = F.btrim(line, F.lit(_WHITESPACE))
        return F.when(content != "", F.xxhash64("site", content))

    return docs.select(
        "site", "page", F.transform(F.split("text", "\n"), hash_line).alias("lines")
    ).distinct()


def _find_boilerplate_keys(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return the hashes of boilerplate lines.

    Both counts use partial aggregation, so a large site is never shuffled to a single task.
    """
    lines = pages.select(
        "site", F.explode(F.array_distinct("lines")).alias("line")
    ).filter("line IS NOT NULL")
    frequent_lines = (
        lines.groupBy("site", "line").count().filter(F.col("count") >= min_pages)
    )
    page_counts = prepare_for_skew_join(
        pages.groupBy("site").agg(F.count("*").alias("pages"))
    )
    return (
        frequent_lines.join(page_counts, "site")
        .filter(F.col("count") / F.col("pages") > max_ratio)
        .select("line")
    )


def drop_boilerplate_lines(
    docs: DataFrame,
    site: ColumnOrName = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of a site's pages and on at least `min_pages`.

    `site` is a column or an expression such as `extract_host("url")`. Every row is returned with all its columns, the
    cleaned text, n_lines and n_lines_dropped; existing columns with those two names are overwritten.

    Text is split on line feeds, and lines are trimmed for comparison. Blank lines are kept. A line counts once per
    page, and rows with the same site and text count as one page, so a heavily duplicated article is not mistaken for
    boilerplate. Null is treated as a separate site. A null text stays null, has no lines and does not count as a page.
    A text that is entirely boilerplate becomes empty.
    """
    text = F.col("text").cast("string")
    site_key = F.xxhash64(as_column(site).cast("string"))
    page_key = F.xxhash64(site_key, text).alias("page")
    pages = materialize(
        _hash_page_lines(
            docs.filter(text.isNotNull()).select(site_key.alias("site"), page_key, text)
        )
    )
    boilerplate = materialize(_find_boilerplate_keys(pages, max_ratio, min_pages))
    indexed_lines = pages.select("page", F.posexplode("lines").alias("place", "line"))
    matched_lines = indexed_lines.join(
        broadcast_if_small(boilerplate, 16), "line", "left_semi"
    )
    drop_positions = materialize(
        matched_lines.groupBy("page").agg(F.collect_list("place").alias("dropped"))
    )
    discard(pages, boilerplate)

    rows = docs.select(wrap_row(), page_key)
    joined = rows.join(
        broadcast_if_small(drop_positions, 40 + 4 * F.size("dropped")), "page", "left"
    )
    with_lines = joined.select(
        "row", "dropped", F.split(F.col("row.text").cast("string"), "\n").alias("lines")
    )
    content_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), place -> lines[place])"
    )
    cleaned_text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(
        F.array_join(content_lines, "\n")
    )
    n_lines, n_dropped = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("long")
        for name in ("lines", "dropped")
    )
    return with_lines.select(
        unwrap_row(
            docs.columns, text=cleaned_text, n_lines=n_lines, n_lines_dropped=n_dropped
        )
    )
