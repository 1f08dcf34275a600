"""The submissions reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOCATION_KEYS = ["state", "city", "masked_zip_4_chars", "masked_zip_2_chars"]


def require_present(df: DataFrame, column: str = "state") -> DataFrame:
    """Keep rows whose ``column`` is not null; an empty string passes."""
    return df.filter(F.col(column).isNotNull())


def submissions_by_location(current: DataFrame) -> DataFrame:
    """Count submissions per exact state, city and masked ZIPs; rows without a state are left out.

    Counts non-null ``submission_id`` values, not distinct ones; every status counts, case
    and spaces matter and a null city is its own group. The aggregate is partial on the map
    side, so a hot location does not concentrate rows before the shuffle.
    """
    return (require_present(current.select(*LOCATION_KEYS, "submission_id"))
            .groupBy(*LOCATION_KEYS).agg(F.count("submission_id").alias("submissions_count")))


def sort_report(df: DataFrame, keys=LOCATION_KEYS) -> DataFrame:
    """Total ascending order on the report keys, nulls first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
