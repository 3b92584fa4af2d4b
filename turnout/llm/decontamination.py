"""Detect benchmark passages in training documents using a positional index of the corpus.

A *window* is a word n-gram from a benchmark item. An item shorter than the window size forms a
single window. Matching ignores ASCII case, ASCII punctuation and whitespace.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.columns import let
from turnout.llm.positional_index import PositionalIndex, build_index, extract_terms
from turnout.operators.joins import lookup_join
from turnout.session import materialize
from turnout.sources.files import scratch_folder

_ROW_KEY = ["segment", "ordinal"]


def benchmark_windows(benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Return ``item_id`` and ``terms`` per window, skipping items with null text or no words."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def build_sliding_windows(terms: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.array_size(terms) - window_words + 1, F.lit(1))
        )
        return F.transform(starts, lambda start: F.slice(terms, start, window_words))

    window_terms = F.explode(
        let(extract_terms(F.col("text")), build_sliding_windows)
    ).alias("terms")
    return benchmark.select("item_id", window_terms).filter(F.array_size("terms") > 0)


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact window match),
    ``item_ids`` (items with an exact match, ascending), ``contaminated`` (whether ``n_hit > 0``)
    and ``n_near`` (words covered by a match with up to ``slop`` inserted words).

    Each indexed row produces one output row, even if its id is null or duplicated. Null or empty
    text has no words. Words in overlapping matches count once, as do duplicate items. An item with
    a null id contributes to the counts but not to ``item_ids``. Other columns are ignored. An empty
    benchmark leaves all documents uncontaminated, and an empty index produces no rows.
    """
    is_exact = F.col("gaps") == 0
    preceding_rows = (
        Window.partitionBy(*_ROW_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def count_newly_covered(condition: Column) -> Column:
        covered_end = F.greatest(
            F.max(F.when(condition, F.col("stop"))).over(preceding_rows), "start"
        )
        return F.when(condition, F.greatest(F.col("stop") - covered_end, F.lit(0)))

    match_stats = (
        index.search(benchmark_windows(benchmark, window_words), slop)
        .withColumns(
            {
                "hit": count_newly_covered(is_exact),
                "near": count_newly_covered(F.lit(True)),
            }
        )
        .groupBy(*_ROW_KEY)
        .agg(
            F.sum("hit").alias("n_hit"),
            F.sum("near").alias("n_near"),
            F.sort_array(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
        )
    )
    return (
        index.documents()
        .join(match_stats, _ROW_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            (F.zeroifnull("n_hit") > 0).alias("contaminated"),
            F.zeroifnull("n_near").alias("n_near"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Drop rows that match a benchmark window with up to ``slop`` inserted words.

    All columns are preserved. Each row is checked on its own text, even with a null or duplicate id.
    """
    join_key = F.xxhash64("doc_id", "text").alias("doc_id")
    with scratch_folder(documents.sparkSession) as scratch_dir:
        index = build_index(documents.select(join_key, "text"), f"{scratch_dir}/index")
        matches = index.search(benchmark_windows(benchmark, window_words), slop)
        contaminated_keys = materialize(matches.select("doc_id").distinct())
    keyed_documents = documents.select(join_key, F.struct("*").alias("document"))
    return lookup_join(
        keyed_documents, contaminated_keys, "doc_id", "left_anti"
    ).select("document.*")
