"""Message counts per tumbling window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators.frames import alias_columns

WINDOW = "15 minutes"
WINDOW_KEY = ("window_start", "window_end", "event_type")
WINDOW_COUNTS = "window_counts"


def count_per_window(messages: DataFrame) -> DataFrame:
    """Return the message count and latest publish time per window and event type."""
    counts = messages.groupBy(F.window("published_at", WINDOW), "event_type").agg(
        *alias_columns(messages=F.count("*"), last_published_at=F.max("published_at"))
    )
    return counts.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        *counts.drop("window").columns
    )
