"""Fast approximate dashboard metrics that shuffle small sketches instead of raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.dashboards.measures import dimension
from turnout.functions import sketches
from turnout.marts.summaries import filter_scheduled
from turnout.operators.frames import alias_columns, subtotals
from turnout.operators.quantiles import QUARTILES

PATIENT_GRAINS = {
    "total": (),
    "clinic": ("clinic_name",),
    "quarter": ("quarter_start",),
    "clinic_quarter": ("clinic_name", "quarter_start"),
}
LEAD_QUANTILES = {**QUARTILES, "q90": 0.9}


def distinct_patients(mart: DataFrame) -> DataFrame:
    """Estimate distinct patients per clinic and quarter, merging the sketches for subtotals."""
    shard_sketches = mart.groupBy(
        "clinic_name", dimension("quarter_start"), sketches.shard()
    ).agg(
        *alias_columns(
            appointments=F.count("*"), patients=sketches.distinct_sketch("patient_id")
        )
    )
    return subtotals(
        shard_sketches,
        PATIENT_GRAINS,
        appointments=F.sum("appointments"),
        approx_patients=sketches.estimate_distinct("patients"),
    )


def lead_quantiles(mart: DataFrame) -> DataFrame:
    """Estimate each clinic's lead-time quartiles and 90th percentile, excluding walk-ins."""
    quantiles = sketches.estimate_quantiles("leads", LEAD_QUANTILES)
    return (
        filter_scheduled(mart)
        .groupBy("clinic_name", sketches.shard())
        .agg(
            *alias_columns(
                appointments=F.count("*"),
                leads=sketches.quantile_sketch("lead_time_days"),
            )
        )
        .groupBy("clinic_name")
        .agg(*alias_columns(appointments=F.sum("appointments"), **quantiles))
    )
