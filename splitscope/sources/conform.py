"""Schema enforcement for the visit log.

:func:`conform_visits` casts the log to the declared column names and types
and splits it by the outcome rule: NULL, 0 or 1 pass on unchanged, anything
else goes to a rejects table.  Labels are not trimmed or case-folded here —
that would silently merge cells the audits are meant to surface.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.sources.tables import VISITS_SCHEMA
from splitscope.storage import publish


def enforce_visits_schema(
    df: DataFrame, column_map: dict[str, str] | None = None, normalize_labels: bool = False
) -> DataFrame:
    """Select the declared visit columns by name, cast to their declared types (casts that fail raise).

    ``column_map`` maps declared names to the source's names where they
    differ.  ``normalize_labels`` lower-cases and right-trims the arm and page
    labels, for sources whose labels differ only in case or trailing spaces;
    it is off by default so the audits can see such variants.
    """
    names = column_map or {}
    cols = []
    for f in VISITS_SCHEMA.fields:
        c = F.col(names.get(f.name, f.name)).cast(f.dataType)
        if normalize_labels and f.name in ("group_name", "landing_page"):
            c = F.lower(F.rtrim(c))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def outcome_is_valid(col: str = "converted"):
    return F.col(col).isNull() | F.col(col).isin(0, 1)


def conform_visits(
    visits: DataFrame, output_dir: str, column_map: dict[str, str] | None = None, normalize_labels: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write conformed visits and rejected rows in one pass; return scans of both.

    The table under ``output_dir`` is partitioned by ``status``
    ('conformed' or 'rejected'); a rerun adds a new version.
    """
    typed = enforce_visits_schema(visits, column_map, normalize_labels)
    status = F.when(outcome_is_valid(), F.lit("conformed")).otherwise(F.lit("rejected"))
    stored = publish(typed.withColumn("status", status), output_dir, ["status"])
    cols = [f.name for f in VISITS_SCHEMA.fields]
    return (
        stored.where(F.col("status") == "conformed").select(*cols),
        stored.where(F.col("status") == "rejected").select(*cols),
    )
