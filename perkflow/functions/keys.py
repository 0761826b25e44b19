"""Small column functions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkflow import schemas as S

NULL_KEY = "null"  # text key of a null grouping field; all such rows share a group


def key_text(c: Column) -> Column:
    """A grouping field as text; null becomes the string ``"null"``."""
    return F.coalesce(c.cast("string"), F.lit(NULL_KEY))


def bill_state(status: Column) -> Column:
    """Bill state from an opening payment's status: only ``completed`` gives 3."""
    return F.when(status == F.lit(S.COMPLETED_STATUS), F.lit(S.STATE_COMPLETED)).otherwise(
        F.lit(S.STATE_OPEN)
    )


def version_order(version: Column, seq: Column) -> Column:
    """Sortable rank of a versioned row: greater version wins, null lowest, later seq on a tie."""
    return F.struct(
        version.isNotNull().alias("has_version"),
        F.coalesce(version, F.lit(0).cast("bigint")).alias("version"),
        seq.alias("seq"),
    )
