"""Wiki space lifecycle: idle spaces, their admins, and orphaned spaces.

Admin grants (``SETSPACEPERMISSIONS``) resolve through the user-key mapping
to wiki accounts by exact user name. Idle spaces are found first, from one
aggregate over content, and only their grants are resolved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyhouse.operators.activity import cutoff, last_activity, unarchived_spaces
from tidyhouse.vocabulary import ADMIN_PERMISSION

SPACE_COLUMNS = ["space_id", "spacekey", "spacename"]


def admin_accounts(permissions: DataFrame, user_mapping: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per admin grant and wiki account it resolves to: ``space_id, perm_id, user_name, active``."""
    grants = permissions.where(
        (F.col("perm_type") == ADMIN_PERMISSION) & F.col("perm_user_key").isNotNull()
    ).select("space_id", "perm_id", F.col("perm_user_key").alias("user_key"))
    mapping = user_mapping.select("user_key", F.col("username").alias("user_name"))
    wiki = accounts.where(F.col("app") == "wiki").select("user_name", "active")
    return grants.join(mapping, "user_key").join(wiki, "user_name")


def idle_spaces(spaces: DataFrame, content: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Unarchived, named spaces whose newest content is strictly before ``as_of - days``."""
    last = last_activity(content.select("space_id", "lastmoddate"), "space_id", "lastmoddate")
    idle = last.where(F.col("last_activity") < cutoff(as_of, days)).select("space_id")
    named = unarchived_spaces(spaces).where(F.col("spacename").isNotNull()).select(*SPACE_COLUMNS)
    return named.join(idle, "space_id")


def spaces_with_admins(idle: DataFrame, admins: DataFrame, flag: str) -> DataFrame:
    """Idle spaces with at least one admin whose account flag is ``flag``, listing those admins.

    ``admins`` comes from ``admin_accounts``; names are sorted and repeats kept.
    """
    matched = admins.where(F.col("active") == flag).join(idle.select("space_id"), "space_id", "left_semi")
    names = matched.groupBy("space_id").agg(F.sort_array(F.collect_list("user_name")).alias("usernames"))
    return idle.join(names, "space_id")


def stale_spaces(
    spaces, content, permissions, user_mapping, accounts, as_of: dt.datetime, days: int = 180
) -> DataFrame:
    """Idle spaces with at least one active admin, listing the active admins (sorted, repeats kept)."""
    idle = idle_spaces(spaces, content, as_of, days)
    return spaces_with_admins(idle, admin_accounts(permissions, user_mapping, accounts), "T")


def orphaned_spaces(
    spaces, content, permissions, user_mapping, accounts, as_of: dt.datetime, days: int = 180
) -> DataFrame:
    """Idle spaces with at least one deactivated admin, listing those admins.

    A space with active and deactivated admins is both stale and orphaned.
    """
    idle = idle_spaces(spaces, content, as_of, days)
    return spaces_with_admins(idle, admin_accounts(permissions, user_mapping, accounts), "F")


def fully_orphaned_spaces(
    spaces, content, permissions, user_mapping, accounts, as_of: dt.datetime, days: int = 180
) -> DataFrame:
    """Orphaned spaces that have no active admin left."""
    admins = admin_accounts(permissions, user_mapping, accounts)
    idle = idle_spaces(spaces, content, as_of, days)
    return without_active_admin(spaces_with_admins(idle, admins, "F"), admins)


def without_active_admin(orphaned: DataFrame, admins: DataFrame) -> DataFrame:
    """Rows of ``orphaned`` whose space has no admin with an active (``'T'``) account."""
    active = admins.where(F.col("active") == "T").select("space_id")
    return orphaned.join(active, "space_id", "left_anti")


def space_successors(orphaned: DataFrame, content: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each space without an active admin, the active wiki user who contributed most to it.

    Ties go to the newest contribution, then to the lowest name. A space to which no
    active user contributed has no successor.
    """
    active = accounts.where((F.col("app") == "wiki") & (F.col("active") == "T")).select(F.col("user_name").alias("creator"))
    items = content.select("space_id", "content_id", "creator", "lastmoddate")
    items = items.join(orphaned.select("space_id"), "space_id", "left_semi").join(active, "creator", "left_semi")
    # Copies of an item are identical rows.
    people = items.distinct().groupBy("space_id", "creator").agg(F.count("*").alias("n"), F.max("lastmoddate").alias("last"))
    oldest = F.lit(2**63 - 1)
    order = F.struct(-F.col("n"), F.coalesce(-F.unix_micros("last"), oldest), "creator")
    best = people.groupBy("space_id").agg(F.min_by(F.struct("creator", "n", "last"), order).alias("best"))
    return orphaned.select("space_id", "spacekey").join(best, "space_id", "left").select(
        "space_id",
        "spacekey",
        F.col("best.creator").alias("successor"),
        F.coalesce("best.n", F.lit(0)).alias("contributions"),
        F.col("best.last").alias("last_contribution"),
    )


def space_last_activity(spaces: DataFrame, content: DataFrame) -> DataFrame:
    """Newest modification and number of distinct content items of every space."""
    per_space = content.where(F.col("space_id").isNotNull()).groupBy("space_id").agg(
        F.max("lastmoddate").alias("last_modified"), F.count_distinct("content_id").alias("content_count")
    )
    return spaces.select("space_id", "spacekey", "status").join(per_space, "space_id", "left").select(
        "space_id", "spacekey", "status", "last_modified", F.coalesce("content_count", F.lit(0)).alias("content_count")
    )


def space_admin_roster(spaces: DataFrame, permissions: DataFrame, user_mapping: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every space's admin grants resolved: active and deactivated admins, unresolved and group grants."""
    grants = permissions.where(F.col("perm_type") == ADMIN_PERMISSION).select(
        "space_id", "perm_id", F.col("perm_user_key").alias("user_key")
    )
    mapping = user_mapping.select("user_key", F.col("username").alias("user_name"))
    wiki = accounts.where(F.col("app") == "wiki").select(F.col("user_name").alias("account_name"), "active")
    resolved = grants.join(mapping, "user_key", "left").join(
        wiki, F.col("user_name") == F.col("account_name"), "left"
    )
    per_space = resolved.groupBy("space_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("active") == "T", F.col("account_name")))).alias("active_admins"),
        F.sort_array(F.collect_list(F.when(F.col("active") == "F", F.col("account_name")))).alias("inactive_admins"),
        F.count(F.when(F.col("user_key").isNotNull() & F.col("account_name").isNull(), 1)).alias("unresolved"),
        F.count(F.when(F.col("user_key").isNull(), 1)).alias("group_grants"),
    )
    empty = F.array().cast("array<string>")
    return spaces.select("space_id", "spacekey").join(per_space, "space_id", "left").select(
        "space_id",
        "spacekey",
        F.coalesce("active_admins", empty).alias("active_admins"),
        F.coalesce("inactive_admins", empty).alias("inactive_admins"),
        F.coalesce("unresolved", F.lit(0)).alias("unresolved"),
        F.coalesce("group_grants", F.lit(0)).alias("group_grants"),
    )
