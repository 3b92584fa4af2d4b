"""Declarative uniqueness and not-null tests for the models."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.marts import layers, names
from turnout.marts.relations import define_relations, define_summaries
from turnout.operators.frames import fill_categories, create_local_frame, union_by_name
from turnout.operators.joins import lookup_join
from turnout.session import run_concurrently, materialize
from turnout.sources.warehouse import Release

RESULTS = "schema_test_results"
VIOLATIONS = "schema_test_violations"

_TEST_COLUMNS = ("relation", "column_name", "test")


class Expectation(NamedTuple):
    """A relation's constraints: ``key`` is unique and non-null; ``filled`` columns are non-null."""

    key: str
    filled: Sequence[str] = ()


_APPOINTMENT_EXPECTATION = Expectation(
    "appointment_id", ("patient_id", "clinic_name", "sms_sent", "no_show")
)

EXPECTATIONS = {
    names.STAGED: _APPOINTMENT_EXPECTATION,
    names.FLAGGED: _APPOINTMENT_EXPECTATION,
    names.DATE_SPINE: Expectation("full_date"),
    names.MART: Expectation("appointment_id"),
    names.CLINIC_SUMMARY: Expectation("clinic_name"),
    names.PATIENT_SUMMARY: Expectation("patient_id"),
}


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the non-null values that occur more than once, with their ``row_count``."""
    counts_df = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter("row_count > 1")


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of ``columns``."""
    return df.filter(" OR ".join(f"{name} IS NULL" for name in columns))


def explode_null_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each row once per null in ``columns``, naming the null column in ``column_name``."""
    null_names_sql = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in columns
    )
    nulls_df = find_rows_with_nulls(df, columns)
    return nulls_df.selectExpr(
        "*", f"explode(array_compact(array({null_names_sql}))) AS column_name"
    )


def build_candidate_relations(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Build the seven relations, reduced but with the same test failures, in three source scans.

    Only rows with a duplicate ID or a null can fail an appointment test. Summary keys depend only
    on which patients and clinics exist, so one row per clinic-patient pair is enough.
    """
    key, required_columns = _APPOINTMENT_EXPECTATION
    duplicates_df = materialize(find_duplicate_values(raw_df, key))
    packed_df = lookup_join(raw_df, duplicates_df, key).withColumn(
        "raw", F.struct(*raw_df.columns)
    )
    passthrough_columns = ["raw", "row_count"]
    has_null = " OR ".join(f"{name} IS NULL" for name in (key, *required_columns))
    candidates_df = layers.flag_appointments(
        layers.stage(packed_df, passthrough_columns), passthrough_columns
    ).filter(f"row_count > 1 OR {has_null}")

    mart_df = layers.raw_to_mart(raw_df)
    keys_df = mart_df.select("clinic_name", "patient_id").distinct()
    candidates_df, keys_df = run_concurrently(
        raw_df.sparkSession,
        lambda: materialize(candidates_df.select("raw.*")),
        lambda: materialize(keys_df),
    )
    return define_relations(candidates_df) | define_summaries(
        union_by_name([mart_df.limit(0), keys_df])
    )


def find_violations(
    relations: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectation] = EXPECTATIONS,
) -> DataFrame:
    """Return one row per violation (a duplicate key or a null value), identified by its ``key``."""
    violation_dfs = []
    for relation, (key, required_columns) in expectations.items():
        df = relations[relation]
        relation_sql = f"'{relation}'"
        key_sql = f"string({key})"
        duplicates_df = find_duplicate_values(df, key)
        nulls_df = explode_null_columns(df, [key, *required_columns])
        violation_dfs += [
            duplicates_df.selectExpr(
                relation_sql, f"'{key}'", "'unique'", key_sql, "row_count"
            ),
            nulls_df.selectExpr(
                relation_sql, "column_name", "'not_null'", key_sql, "1L"
            ),
        ]
    return union_by_name(
        violation_df.toDF(*_TEST_COLUMNS, "key", "row_count")
        for violation_df in violation_dfs
    )


def summarize_test_results(
    violations_df: DataFrame, expectations: Mapping[str, Expectation] = EXPECTATIONS
) -> DataFrame:
    """Return one row per declared test, with its failure count from ``violations_df``."""
    declared_tests = [
        (relation, column, test)
        for relation, (key, required_columns) in expectations.items()
        for column, test in [
            (key, "unique"),
            *((name, "not_null") for name in (key, *required_columns)),
        ]
    ]
    tests_df = create_local_frame(
        violations_df.sparkSession,
        declared_tests,
        "relation string, column_name string, test string",
    )
    failures_df = violations_df.groupBy(*_TEST_COLUMNS).agg(
        F.count("*").alias("failures")
    )
    return fill_categories(failures_df, tests_df, ["failures"]).selectExpr(
        "*", "failures = 0 AS passed"
    )


def run_tests(
    release: Release,
    relations: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectation] = EXPECTATIONS,
) -> DataFrame:
    """Run all tests without stopping on failure, and store the violations and results."""
    release.replace(VIOLATIONS, find_violations(relations, expectations))
    release.replace(
        RESULTS, summarize_test_results(release.table(VIOLATIONS), expectations)
    )
    return release.table(RESULTS)
