"""Detection of clinic names that are missing from the sites table.

Reports match names exactly, so a misspelt name is treated as a separate clinic with no district
or capacity. This check lists such names for correction at the source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.functions.times import utc_date
from turnout.operators.frames import alias_columns


def _normalize_name(column: str) -> Column:
    return F.collate(F.trim(column), "UNICODE_CI").alias("spelling")


def unlisted_clinics(raw_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Return each unlisted clinic name with its row count, booking date range and ``likely_site``.

    A site is suggested only if it is the sole match when ignoring case, surrounding spaces and
    Unicode accent composition.
    """
    booking_date = utc_date("scheduled_day")
    usage_aggs = alias_columns(
        row_count=F.count("*"),
        first_booked=F.min(booking_date),
        last_booked=F.max(booking_date),
    )
    unique_match = F.when(F.count("*") == 1, F.min("clinic")).alias("likely_site")
    return (
        raw_df.dropna(subset="clinic")
        .groupBy("clinic")
        .agg(*usage_aggs)
        .join(sites_df, "clinic", "left_anti")
        .select("*", _normalize_name("clinic"))
        .join(
            sites_df.groupBy(_normalize_name("clinic")).agg(unique_match),
            "spelling",
            "left",
        )
        .drop("spelling")
    )
