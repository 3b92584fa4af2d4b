"""Bucketing of numeric values into labelled, right-closed intervals."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Buckets:
    """Consecutive intervals with inclusive upper edges. The last has no upper bound."""

    upper_edges: tuple[int, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.upper_edges) + 1:
            raise ValueError(
                "give one label per upper edge, and one for everything above"
            )
        if list(self.upper_edges) != sorted(set(self.upper_edges)):
            raise ValueError("upper edges must increase")

    def position(self, value: Column, unit: int = 1) -> Column:
        """Return the 1-based bucket position, or null for null. Edges are scaled by ``unit``."""
        position = F.when(value.isNull(), None)
        for index, edge in enumerate(self.upper_edges, start=1):
            position = position.when(value <= edge * unit, index)
        return position.otherwise(len(self.labels))

    def label_at(self, position: Column) -> Column:
        """Return the label of the bucket at a 1-based position."""
        return F.get(F.lit(list(self.labels)), position - 1)

    def label(self, value: Column) -> Column:
        """Return the label of the bucket containing the value."""
        return self.label_at(self.position(value))

    def numbered(self) -> "Buckets":
        """Return a copy with labels prefixed ``1.``, ``2.``, etc. so they sort in bucket order."""
        labels = (
            f"{index}. {label}" for index, label in enumerate(self.labels, start=1)
        )
        return Buckets(self.upper_edges, tuple(labels))


def clip(value: Column, lower: int, upper: int) -> Column:
    """Clamp the value to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
