"""Measure how often patient attributes change between visits.

The results show whether a separate patient history is needed alongside the denormalized mart.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnout.analysis.sequences import (
    RETURN_PATTERNS,
    TWO_VISIT_ATTRIBUTES,
    TWO_VISIT_PATTERNS,
)
from turnout.functions.exact import percent
from turnout.operators.frames import (
    fill_categories,
    create_local_frame,
    alias_columns,
    union_by_name,
)
from turnout.operators.histograms import histogram
from turnout.session import materialize

# Bucket edges, in days, for comparing gaps between visits.
GAP_EDGES = (30, 60, 90, 120, 180, 365)
GAP_BINS = 40


def attribute_change_summary(
    two_visits: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Count visit pairs, changed pairs and per-attribute changes by study and pattern."""
    studies = {
        "two_visits": (two_visits, TWO_VISIT_PATTERNS),
        "long_gap": (transitions, RETURN_PATTERNS),
    }
    change_counts = {
        f"{name}_changes": F.count_if(F.col(f"diff_{name}") != 0)
        for name in TWO_VISIT_ATTRIBUTES
    }
    counts = {
        "pairs": F.count("*"),
        "changed": F.count_if("any_change"),
        **change_counts,
    }
    observed = (
        union_by_name(
            pairs.withColumn("study", F.lit(study))
            for study, (pairs, _) in studies.items()
        )
        .groupBy("study", "pattern")
        .agg(*alias_columns(**counts))
    )
    categories = create_local_frame(
        two_visits.sparkSession,
        [
            (study, pattern)
            for study, (_, patterns) in studies.items()
            for pattern in patterns
        ],
        "study string, pattern string",
    )
    return (
        fill_categories(observed, categories, list(counts))
        .withColumn(
            "age_changes", F.when(F.col("study") == "two_visits", F.col("age_changes"))
        )
        .select(
            "study",
            "pattern",
            "pairs",
            "changed",
            (F.col("pairs") - F.col("changed")).alias("unchanged"),
            percent("changed", "pairs").alias("changed_pct"),
            *change_counts,
        )
    )


def _count_pairs_by_gap(transitions: DataFrame) -> DataFrame:
    """Count pairs by pattern and gap. Rows per pattern are bounded by the date range in days."""
    return transitions.groupBy("pattern", "gap_days").agg(
        *alias_columns(pairs=F.count("*"), changed=F.count_if("any_change"))
    )


def change_by_gap_bucket(
    transitions: DataFrame, edges: Sequence[int] = GAP_EDGES
) -> DataFrame:
    """Compute the percentage of changed pairs per pattern and gap bucket.

    Gaps at or below the first edge are excluded. The last non-empty bucket ends one day after
    the pattern's longest gap.
    """
    gap = F.col("gap_days")
    edge_array = F.lit(list(edges))
    max_upper_bound = F.max(gap).over(Window.partitionBy("pattern")) + 1
    lower = F.array_max(F.filter(edge_array, lambda edge: edge < gap))
    upper = F.least(
        F.array_min(F.filter(edge_array, lambda edge: edge >= gap)), max_upper_bound
    )
    return (
        _count_pairs_by_gap(transitions.filter(gap > min(edges)))
        .withColumn("gap_bucket", F.format_string("%d–%dd", lower + 1, upper))
        .groupBy("pattern", "gap_bucket")
        .agg(*alias_columns(pairs=F.sum("pairs"), changed=F.sum("changed")))
        .withColumn("changed_pct", percent("changed", "pairs"))
    )


def gap_histogram(transitions: DataFrame, bins: int = GAP_BINS) -> DataFrame:
    """Compute the histogram and exact median of gaps for each pattern."""
    gaps = materialize(
        _count_pairs_by_gap(transitions).selectExpr(
            "pattern AS series", "bigint(gap_days) AS value", "pairs"
        )
    )
    medians = gaps.groupBy("series").agg(
        F.percentile("value", 0.5, F.col("pairs")).alias("median_gap_days")
    )
    return (
        histogram(gaps, dict.fromkeys(RETURN_PATTERNS, bins), weight="pairs")
        .join(medians, "series")
        .withColumnsRenamed({"series": "pattern", "count": "pairs"})
    )
