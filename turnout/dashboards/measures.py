"""Named measures: each rate is defined once and can be aggregated at any grain.

Finance counts every appointment. Operations excludes walk-ins, who are already on site.
If the mart has a ``WEIGHT_COLUMN``, it holds the number of appointments each row represents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.operators.frames import make_count_function, alias_columns, subtotals


@dataclass(frozen=True)
class Measure:
    """A count of ``population`` rows, or the fraction matching ``outcome`` (both SQL predicates)."""

    population: str
    outcome: str | None = None


_POPULATIONS = {"finance": "true", "operations": "NOT same_day_appointment"}
_OUTCOMES = {
    "appointments": None,
    "no_show_rate": "no_show",
    "utilization_rate": "is_utilized",
}

MEASURES = {
    f"{team}_{name}": Measure(population, outcome)
    for team, population in _POPULATIONS.items()
    for name, outcome in _OUTCOMES.items()
}

# SQL expressions for derived dimensions. Any mart column can also be used as a dimension.
DERIVED_DIMENSIONS = {
    "month_start": "make_date(year, month, 1)",
    "quarter_start": "make_date(year, quarter * 3 - 2, 1)",
}

STANDARD_GRAINS = {
    "total": (),
    "clinic": ("clinic_name",),
    "month": ("month_start",),
    "clinic_month": ("clinic_name", "month_start"),
}


def dimension(name: str) -> Column:
    """Resolve a name to a mart column or derived dimension."""
    return F.expr(DERIVED_DIMENSIONS.get(name, name)).alias(name)


def serve(
    mart: DataFrame,
    measures: Sequence[str] = tuple(MEASURES),
    grains: Mapping[str, Sequence[str]] = STANDARD_GRAINS,
) -> DataFrame:
    """Aggregate the given measures at each grain. Rates are computed from counts, not averaged."""
    if unknown := [name for name in measures if name not in MEASURES]:
        raise ValueError(f"unknown measures {unknown}; choose from {list(MEASURES)}")
    count_rows = make_count_function(mart)
    count_exprs = {}
    measure_exprs = {}
    for name in measures:
        measure = MEASURES[name]
        in_population = F.expr(measure.population)
        count_exprs[f"{name}_rows"] = count_rows(in_population)
        measure_exprs[name] = F.sum(f"{name}_rows")
        if measure.outcome:
            count_exprs[f"{name}_hits"] = count_rows(
                in_population & F.expr(measure.outcome)
            )
            measure_exprs[name] = F.try_divide(
                F.sum(f"{name}_hits"), measure_exprs[name]
            )
    finest_grain = dict.fromkeys(chain.from_iterable(grains.values()))
    base_counts = mart.groupBy(*map(dimension, finest_grain)).agg(
        *alias_columns(**count_exprs)
    )
    return subtotals(base_counts, grains, **measure_exprs)


def no_show_rates(mart: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``appointments``, ``no_shows`` and the unrounded ``no_show_rate`` for each group."""
    count_rows = make_count_function(mart)
    appointments = count_rows()
    no_shows = count_rows(F.col("no_show"))
    rate = F.try_divide(no_shows, appointments)
    return mart.groupBy(*keys).agg(
        *alias_columns(appointments=appointments, no_shows=no_shows, no_show_rate=rate)
    )
