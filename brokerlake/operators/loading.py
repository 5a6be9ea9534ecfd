"""Merging incoming records into stored tables.

``upsert_users`` merges landed user records into the stored users table:
one row per account, the newest incoming record per account wins (latest
``landed_at``, then higher ``file_id``, then higher ``record_no``), and a
stored account is overwritten only in the columns its file's header supplied;
an empty supplied value becomes null. It is one aggregation (the winner per
account, computed partially per partition) and one full outer join of two
one-row-per-account tables, so no account's records gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerlake.schemas import USER_COLUMNS

# Landed header name of each stored user column ('user_id' is 'id' in files).
_FILE_NAME = {"user_id": "id"}


def latest_incoming(incoming: DataFrame) -> DataFrame:
    """The winning landed record of every account, with the header names its file supplied."""
    values = [c for c, _ in USER_COLUMNS if c not in ("user_id", "exported_at")]
    order = F.struct("landed_at", "file_id", "record_no")
    return (
        incoming.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by(F.struct(*values, "layout", F.col("landed_at").alias("_landed")), order).alias("w"))
        .select("user_id", *[F.col(f"w.{c}").alias(c) for c in values], "w.layout", F.col("w._landed").alias("_landed"))
    )


def upsert_users(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored users with the incoming records merged in; one row per ``user_id``.

    ``incoming`` holds typed landed user rows with ``user_id``, ``layout``
    (the file's header names), ``landed_at``, ``file_id`` and ``record_no``.
    Accounts without incoming records are unchanged; ``exported_at`` of an
    added or overwritten account is its winning file's ``landed_at``.
    Applying the same files again gives the same table.
    """
    winners = latest_incoming(incoming)
    s = stored.alias("s")
    w = winners.alias("w")
    joined = s.join(w, F.col("s.user_id") == F.col("w.user_id"), "full_outer")
    has_incoming = F.col("w.user_id").isNotNull()
    out = [F.coalesce(F.col("w.user_id"), F.col("s.user_id")).alias("user_id")]
    for name, kind in USER_COLUMNS[1:]:
        if name == "exported_at":
            out.append(F.when(has_incoming, F.col("w._landed")).otherwise(F.col("s.exported_at")).alias(name))
            continue
        supplied = F.coalesce(F.array_contains(F.col("w.layout"), F.lit(_FILE_NAME.get(name, name))), F.lit(False))
        out.append(
            F.when(has_incoming & supplied, F.col(f"w.{name}"))
            .otherwise(F.col(f"s.{name}"))
            .cast(kind)
            .alias(name)
        )
    return joined.select(*out)


def facts_of_known_users(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Fact rows whose account is in ``users``; the others are left out."""
    return facts.join(users.select("user_id"), "user_id", "left_semi").select(*facts.columns)
