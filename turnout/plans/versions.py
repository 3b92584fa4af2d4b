"""Maintain the current version of each appointment from changes that may arrive out of order.

A version consists of the 14 raw source columns plus ``updated_at``, ``change_id`` and
``is_deleted``. Cancelled and invalid versions are retained as tombstones, so that an older,
late-arriving change cannot restore an appointment.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout import schemas
from turnout.functions.identifiers import repaired_id
from turnout.marts import layers
from turnout.marts.calendar import DEFAULT_CALENDAR, Calendar
from turnout.operators.frames import alias_columns
from turnout.operators.latest import latest_per_key, deduplicate_by_key
from turnout.session import materialize
from turnout.sources.warehouse import Release

VERSIONS = "appointment_versions"
VERSION_ORDER = ("updated_at", "change_id")
VERSION_COLUMNS = (*schemas.APPOINTMENTS, *VERSION_ORDER, "is_deleted")


def current_versions(changes: DataFrame) -> DataFrame:
    """Return the latest version of each appointment in ``changes``."""
    return latest_per_key(
        changes.select(*VERSION_COLUMNS), ["appointment_id"], VERSION_ORDER
    )


def extract_versions(raw: DataFrame) -> DataFrame:
    """Convert a full extract to one baseline version per appointment, ordered before any change."""
    default_metadata = alias_columns(
        updated_at=F.lit(None).cast("timestamp"),
        change_id=F.lit(None).cast("bigint"),
        is_deleted=False,
    )
    return deduplicate_by_key(
        raw.select(*schemas.APPOINTMENTS), "appointment_id"
    ).select("*", *default_metadata)


def filter_active(versions: DataFrame) -> DataFrame:
    """Filter out cancelled versions. A null flag counts as active, since messages may omit it."""
    return versions.filter("is_deleted IS NOT TRUE")


def versions_to_mart(
    versions: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build mart rows from the active current versions, retaining ``updated_at``."""
    return layers.raw_to_mart(filter_active(versions), calendar, keep=["updated_at"])


@dataclass(frozen=True)
class Revision:
    """The changeset produced by comparing a batch of changes with the stored versions.

    ``pairs`` has one row per appointment with a new version: the ``after`` struct and the
    ``before`` struct it replaces, if any. Rows keep their shuffle partitioning by ``appointment_id``.
    """

    pairs: DataFrame

    @classmethod
    def of(
        cls,
        changes: DataFrame,
        release: Release,
        required_columns: Collection[str],
        extract_only: bool = False,
    ) -> "Revision":
        """Compare changes with the stored versions. A replayed batch produces no pairs.

        Only the source columns in ``required_columns`` are read from storage; the rest are null in
        ``before``. If none are required, extract rows are skipped because any change supersedes
        them, and if ``extract_only`` is also set, the stored versions are not scanned at all.
        """
        latest = _pack_as_struct(current_versions(changes), "after")
        null_version = F.lit(None).cast(latest.schema["after"].dataType)
        if VERSIONS not in release:
            return cls(materialize(latest).withColumn("before", null_version))
        if extract_only and not required_columns:
            candidates = latest.withColumn("before", null_version)
        else:
            changed_ids = materialize(changes.select("appointment_id").distinct())
            stored = release.table(VERSIONS, keys=changed_ids)
            if not required_columns:
                stored = stored.filter("updated_at IS NOT NULL")
            before = _pack_as_struct(
                _nullify_unused_columns(stored, required_columns), "before"
            )
            candidates = latest.join(before.hint("merge"), "appointment_id", "left")
        return cls(
            materialize(
                candidates.filter(
                    _version_sort_key("after") > _version_sort_key("before")
                )
            )
        )

    @cached_property
    def size(self) -> int:
        """The number of appointments with a new version."""
        return self.pairs.count()

    def after(self) -> DataFrame:
        """Return the new versions."""
        return self.pairs.select("after.*")

    def appointment_ids(self) -> DataFrame:
        """Return the IDs of appointments with a new version."""
        return self.pairs.select("appointment_id")

    def moves(self, sides: Sequence[str] = ("before", "after")) -> DataFrame:
        """Pair each ``appointment_id`` with its repaired ``patient_id`` from each of ``sides``."""
        raw_id = F.explode(F.array(*(f"{side}.patient_id" for side in sides))).alias(
            "number"
        )
        patient_id = repaired_id(F.col("number")).alias("patient_id")
        return (
            self.pairs.select("appointment_id", raw_id)
            .select("appointment_id", patient_id)
            .dropna()
        )

    @cached_property
    def moves_per_patient(self) -> DataFrame:
        """The ``count`` of before and after versions for each affected ``patient_id``."""
        return materialize(self.moves().groupBy("patient_id").count())

    def patients(self) -> DataFrame:
        """Return the distinct patient IDs in the before and after versions."""
        return self.moves_per_patient.select("patient_id")

    @cached_property
    def patient_count(self) -> int:
        """The number of affected patients."""
        return self.patients().count()

    def signed_mart_rows(self, calendar: Calendar) -> DataFrame:
        """Return the mart delta, with ``sign`` 1 for added rows and -1 for retracted rows."""
        signed = self.pairs.selectExpr(
            "stack(2, 1, after, -1, before) AS (sign, version)"
        )
        return layers.raw_to_mart(
            filter_active(signed.select("version.*", "sign")), calendar, keep=["sign"]
        )


def _nullify_unused_columns(
    versions: DataFrame, required_columns: Collection[str]
) -> DataFrame:
    return versions.withColumns(
        {
            name: F.expr(f"CAST(NULL AS {data_type})")
            for name, data_type in schemas.APPOINTMENTS.items()
            if name not in ("appointment_id", *required_columns)
        }
    )


def _pack_as_struct(versions: DataFrame, side: str) -> DataFrame:
    return versions.select("appointment_id", F.struct("*").alias(side))


def _version_sort_key(side: str) -> Column:
    return F.struct(*(f"{side}.{name}" for name in VERSION_ORDER))
