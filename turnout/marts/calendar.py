"""The mart's date range, date spine and calendar attributes."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.functions.times import timestamp_literal, utc_date
from turnout.operators.frames import fill_categories

# English names in calendar order; weeks start on Monday.
_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range."""

    first_day: date = date(2015, 1, 1)
    last_day: date = date(2030, 1, 1)

    def covers(self, timestamp: str) -> Column:
        """Test whether a timestamp's UTC date is in range. Supports Parquet predicate pushdown."""
        end = self.last_day + timedelta(days=1)
        return (F.col(timestamp) >= timestamp_literal(self.first_day)) & (
            F.col(timestamp) < timestamp_literal(end)
        )

    def spine(self, spark: SparkSession) -> DataFrame:
        """Build the date spine: one row per day with ``full_date`` and its calendar attributes."""
        days = spark.range(
            0, (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        full_date = F.date_add(F.lit(self.first_day), F.col("id").cast("int"))
        return days.select(full_date.alias("full_date")).withColumns(
            calendar_attributes(F.col("full_date"))
        )


DEFAULT_CALENDAR = Calendar()


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Derive calendar year, quarter, month, ISO week and weekday, and English month/day names."""
    month, weekday = F.month(day), F.weekday(day) + 1
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": month,
        "month_name": F.element_at(F.split(F.lit(_MONTHS), " "), month),
        "week_of_year": F.weekofyear(day),
        "day_of_week": weekday,
        "day_name": F.element_at(F.split(F.lit(_WEEKDAYS), " "), weekday),
    }


def date_coverage(spine: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the date spine with the raw appointment count for each day."""
    daily_counts = raw.groupBy(utc_date("appointment_day").alias("full_date")).agg(
        F.count("*").alias("appointments")
    )
    return fill_categories(daily_counts, spine, ["appointments"])
