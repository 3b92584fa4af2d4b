"""Boilerplate removal: drop lines repeated on most of a site's pages (menus, footers, notices).

Line frequency is computed per host. A line that is boilerplate on one site is preserved on
another, and a small site's footer is detected even though it is rare in the overall corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.columns import count_below, let
from turnout.operators.joins import lookup_join
from turnout.session import materialize

_WHITESPACE = " \t\r\f\v"


def _line_key(line: Column) -> Column:
    """Hash the trimmed line, returning null for a blank line."""
    return let(
        F.btrim(line, F.lit(_WHITESPACE)),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def boilerplate_lines(
    pages: DataFrame, ratio: float = 0.5, min_pages: int = 2
) -> DataFrame:
    """Find lines that occur on more than ``ratio`` of a host's pages and on at least ``min_pages``.

    Returns ``host``, ``line`` (a 64-bit hash), ``pages`` and ``host_pages``. Lines are hashed and
    counted map-side, so no page text is shuffled.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    line_keys = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), _line_key)
    # Append a null key to every page to get the host's page count in the same pass.
    distinct_keys = F.array_distinct(
        F.array_append(line_keys, F.lit(None).cast("long"))
    )
    counts = materialize(
        pages.filter(F.col("host").isNotNull())
        .select("host", F.explode_outer(distinct_keys).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    totals = counts.filter(F.col("line").isNull()).select(
        "host", F.col("pages").alias("host_pages")
    )
    repeated_lines = lookup_join(
        counts.filter(F.col("line").isNotNull()), totals, "host", "inner"
    )
    return repeated_lines.filter(F.col("pages") / F.col("host_pages") > ratio)


def drop_boilerplate(
    pages: DataFrame, ratio: float = 0.5, min_pages: int = 2
) -> DataFrame:
    """Remove the boilerplate lines of each ``host`` from the ``text`` of its pages.

    Preserves all rows and columns and adds ``n_lines`` and ``n_dropped``, overwriting any existing
    columns with those names. Lines are trimmed for comparison and counted once per page. Blank
    lines and lines exactly at the ``ratio`` threshold are kept. Pages with a null host are
    unchanged. Null or empty text is preserved, has zero lines, and still counts towards the host's
    page total. Duplicate rows count as separate pages. Empty input produces empty output.
    """
    # Each host's array size is bounded by its mean number of lines per page divided by the ratio.
    boilerplate_by_host = materialize(
        boilerplate_lines(pages, ratio, min_pages)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )
    sorted_keys = F.col("boilerplate")

    def is_content(line: Column) -> Column:
        is_boilerplate = let(
            _line_key(line),
            lambda key: F.get(sorted_keys, count_below(sorted_keys, key)) == key,
        )
        return ~is_boilerplate.eqNullSafe(True)

    text = F.col("page.text")
    lines = F.when(text != "", F.split(text, "\n")).otherwise(F.array())
    cleaned_text = F.when(text.isNotNull(), F.array_join("kept", "\n"))
    page_struct = F.struct("*").dropFields("n_lines", "n_dropped")
    return (
        lookup_join(
            pages.select("host", page_struct.alias("page")), boilerplate_by_host, "host"
        )
        .withColumn("lines", lines)
        .withColumn("kept", F.filter("lines", is_content))
        .withColumn("page", F.col("page").withField("text", cleaned_text))
        .select(
            "page.*",
            F.array_size("lines").cast("long").alias("n_lines"),
            (F.array_size("lines") - F.array_size("kept"))
            .cast("long")
            .alias("n_dropped"),
        )
    )
