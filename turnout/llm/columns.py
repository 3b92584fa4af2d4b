"""Native Spark column expressions and DataFrame transformations shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from turnout.session import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search.

    Both arguments are evaluated at every step, so they should be cheap or bound with ``let``.
    """

    def search_step(acc: Column, exponent: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(
            F.try_element_at(sorted_array, candidate) < value, candidate
        ).otherwise(acc)

    max_exponent = F.log2(F.array_size(sorted_array) + 1).cast("int")
    return F.aggregate(
        F.sequence(max_exponent, F.lit(0), F.lit(-1)), F.lit(0), search_step
    )


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which stays exact beyond a double's 53 bits of precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], **sum_columns: str
) -> DataFrame:
    """Add an exclusive prefix sum, ordered by ``order_by``, for each ``output_name=input_column``.

    Rows are range-partitioned and summed within each partition, then offset by the total of all
    preceding partitions. Only one row per partition goes through the global window.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    tagged_df = materialize(partitioned_df.withColumn("_range", F.spark_partition_id()))
    partition_window = Window.partitionBy("_range").orderBy(*order_by)

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    offsets_df = (
        tagged_df.groupBy("_range")
        .agg(*(F.sum(column).alias(name) for name, column in sum_columns.items()))
        .select(
            "_range",
            *(
                sum_preceding(name, Window.orderBy("_range")).alias(name)
                for name in sum_columns
            )
        )
    )
    prefix_sums = {
        name: F.col(name) + sum_preceding(column, partition_window)
        for name, column in sum_columns.items()
    }
    return (
        tagged_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(prefix_sums)
        .drop("_range")
    )
