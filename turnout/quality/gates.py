"""Quality gate for the change feed: each load is either published in full or blocked."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.marts import layers, names
from turnout.operators.frames import fill_categories, alias_columns
from turnout.quality.schema_tests import EXPECTATIONS
from turnout.schemas import FLAGS
from turnout.session import run_concurrently
from turnout.sources.warehouse import Warehouse

LOAD_RESULTS = "load_verdicts"
ACCEPTED = "accepted_changes"
VIOLATIONS = "load_violations"

# Inclusive ranges of allowed codes.
ACCEPTED_RANGES = {
    **dict.fromkeys((*FLAGS, "sms_reminder"), (0, 1)),
    "disability": (0, 4),
}
NOT_NULL_COLUMNS = ("patient_id", "clinic", "sms_reminder", "no_show")


def flag_violations(
    df: DataFrame,
    ranges: Mapping[str, tuple[int, int]] = ACCEPTED_RANGES,
    required_columns: Sequence[str] = NOT_NULL_COLUMNS,
) -> DataFrame:
    """Add ``out_of_range`` and ``has_null`` flags. Nulls pass the range checks."""
    range_violations = (
        ~F.col(name).between(*bounds) for name, bounds in ranges.items()
    )
    return df.withColumns(
        {
            "out_of_range": reduce(or_, range_violations, F.lit(False)).eqNullSafe(
                True
            ),
            "has_null": reduce(or_, map(F.isnull, required_columns), F.lit(False)),
        }
    )


def flag_test_failures(changes_df: DataFrame) -> DataFrame:
    """Add ``fails_null_test`` and ``fails_range_test`` to changes. Cancellations are exempt.

    Null checks run on the staged values that the marts use, so an unknown outcome or a patient ID
    that cannot be repaired also fails.
    """
    passthrough_columns = ["out_of_range", "change"]
    checked_df = flag_violations(changes_df).withColumn(
        "change", F.struct(*changes_df.columns)
    )
    flagged_df = layers.flag_appointments(
        layers.stage(checked_df, passthrough_columns), passthrough_columns
    )
    is_not_deleted = F.expr("change.is_deleted IS NOT TRUE")
    has_null = reduce(or_, map(F.isnull, EXPECTATIONS[names.FLAGGED].filled))
    return flagged_df.select(
        "change.*",
        (is_not_deleted & has_null).alias("fails_null_test"),
        (is_not_deleted & F.col("out_of_range")).alias("fails_range_test"),
    )


def evaluate_loads(checked_df: DataFrame) -> DataFrame:
    """Return each load's failure counts and its status, ``passed`` or ``blocked``."""
    range_failures = F.count_if("out_of_range")
    null_failures = F.count_if("has_null")
    return checked_df.groupBy("load_date").agg(
        *alias_columns(
            row_count=F.count("*"),
            range_failures=range_failures,
            null_failures=null_failures,
            status=F.when(range_failures + null_failures == 0, "passed").otherwise(
                "blocked"
            ),
        )
    )


def validate_and_publish_loads(
    changes_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Validate all loads, then publish passing loads and violating rows to separate tables.

    Returns each load's validation result with the number of rows written downstream.
    """
    checked_df = flag_violations(changes_df)
    with warehouse.release() as release:
        release.replace(LOAD_RESULTS, evaluate_loads(checked_df))
        results_df = release.table(LOAD_RESULTS)
        # Only one row per day is collected. Literal dates enable partition pruning on load_date.
        blocked_dates = [
            row.load_date for row in results_df.filter("status = 'blocked'").collect()
        ]
        is_blocked = F.col("load_date").isin(blocked_dates)
        violations_df = checked_df.filter(is_blocked).filter("out_of_range OR has_null")
        run_concurrently(
            warehouse.spark,
            lambda: release.replace(ACCEPTED, changes_df.filter(~is_blocked)),
            lambda: release.replace(VIOLATIONS, violations_df),
        )
    written_counts_df = (
        release.table(ACCEPTED)
        .groupBy("load_date")
        .agg(F.count("*").alias("written_rows"))
    )
    return fill_categories(written_counts_df, results_df, ["written_rows"])
