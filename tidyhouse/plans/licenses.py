"""Code-host licenses and directory accounts: who holds a seat, who uses it, what to revoke.

A license group is a code-host group whose name starts with the license
prefix (case-sensitive) and that is active in at least one directory. The
group catalog is tiny next to accounts and memberships; Spark broadcasts it
when its measured size is under the broadcast threshold and shuffles
otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyhouse.functions.parse import last_login, valid_login_values
from tidyhouse.operators.activity import cutoff, idle_days, unarchived_projects
from tidyhouse.operators.digest import digest
from tidyhouse.vocabulary import ADMIN_PERMISSION, LOGIN_ATTRIBUTE, TRACKER_SEAT_GROUPS


def license_groups(user_groups: DataFrame, prefix: str = "stash-") -> DataFrame:
    """Distinct names of code-host license groups."""
    return (
        user_groups.where((F.col("app") == "codehost") & F.col("group_name").startswith(prefix) & (F.col("active") == "T"))
        .select(F.col("group_name").alias("parent_name"))
        .distinct()
    )


def licensed_memberships(memberships: DataFrame, user_groups: DataFrame, prefix: str = "stash-") -> DataFrame:
    """Code-host memberships in license groups: ``directory_id, lower_child_name, parent_name``."""
    m = memberships.where(F.col("app") == "codehost").select("directory_id", "lower_child_name", "parent_name")
    return m.join(license_groups(user_groups, prefix), "parent_name", "left_semi")


def _licensed_accounts(accounts: DataFrame, memberships: DataFrame, user_groups: DataFrame, prefix: str) -> DataFrame:
    """Active code-host accounts with at least one license membership in their own directory."""
    active = accounts.where((F.col("app") == "codehost") & (F.col("active") == "T"))
    lm = licensed_memberships(memberships, user_groups, prefix).select(
        "directory_id", F.col("lower_child_name").alias("lower_user_name")
    )
    return active.join(lm, ["directory_id", "lower_user_name"], "left_semi")


def inactive_licensed_users(
    accounts: DataFrame,
    memberships: DataFrame,
    user_groups: DataFrame,
    as_of: dt.datetime,
    directory_id: int | None,
    days: int = 60,
    prefix: str = "stash-",
    keep_directory: bool = False,
) -> DataFrame:
    """Active accounts of one directory (every directory when None) holding license groups,
    per login value older than ``as_of - days``.

    Accounts without a readable login never appear: a missing login is not
    evidence of inactivity.
    """
    acc = accounts.where((F.col("app") == "codehost") & (F.col("active") == "T"))
    mem = licensed_memberships(memberships, user_groups, prefix)
    if directory_id is not None:
        acc = acc.where(F.col("directory_id") == directory_id)
        mem = mem.where(F.col("directory_id") == directory_id)
    logins = acc.select(
        "directory_id", "user_name", "lower_user_name", "display_name",
        F.explode(valid_login_values(F.col("attributes"))).alias("ms"),
    ).withColumn("last_login", F.timestamp_millis("ms"))
    idle = logins.where(F.col("last_login") < cutoff(as_of, days))
    mem = mem.withColumnRenamed("lower_child_name", "lower_user_name")
    joined = idle.join(mem, ["directory_id", "lower_user_name"])
    keys = (["directory_id"] if keep_directory else []) + ["user_name", "display_name", "last_login"]
    return joined.groupBy(*keys).agg(F.sort_array(F.collect_list("parent_name")).alias("group_names"))


def license_revocation_actions(inactive: DataFrame, max_groups: int | None = None) -> DataFrame:
    """One ``remove_membership`` per inactive user and distinct license group held."""
    pairs = inactive.select("user_name", F.explode("group_names").alias("group_name")).distinct()
    if max_groups is not None:
        rank = F.dense_rank().over(Window.partitionBy("user_name").orderBy("group_name"))
        pairs = pairs.withColumn("_rank", rank).where(F.col("_rank") <= max_groups).drop("_rank")
    return pairs.withColumn("action", F.lit("remove_membership"))


def revocation_digest(actions: DataFrame, inactive: DataFrame, heading: str, max_lines: int = 50) -> DataFrame:
    """Chat messages naming each revoked user and their groups, ``max_lines`` users per message."""
    names = inactive.groupBy("user_name").agg(F.max("display_name").alias("display_name"))
    per_user = actions.groupBy("user_name").agg(F.array_sort(F.collect_set("group_name")).alias("groups"))
    lines = per_user.join(names, "user_name", "left")
    line = F.concat(
        F.coalesce("display_name", "user_name"), F.lit(" was removed from groups "), F.array_join("groups", ", ")
    )
    return digest(lines, line, ["user_name"], heading, max_lines)


def last_login_per_account(accounts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Latest readable login and whole days since, for every account."""
    out = accounts.select("user_id", "app", "directory_id", "user_name", last_login(F.col("attributes")).alias("last_login"))
    return out.withColumn("idle_days", idle_days(F.col("last_login"), as_of))


def user_license_groups(accounts: DataFrame, memberships: DataFrame, user_groups: DataFrame, prefix: str = "stash-") -> DataFrame:
    """License groups held by each code-host account, whatever its login age."""
    acc = accounts.where(F.col("app") == "codehost").select("user_id", "user_name", "lower_user_name", "directory_id", "active")
    lm = licensed_memberships(memberships, user_groups, prefix).withColumnRenamed("lower_child_name", "lower_user_name")
    joined = acc.join(lm, ["directory_id", "lower_user_name"])
    return joined.groupBy("user_id", "user_name", "directory_id", "active").agg(
        F.array_sort(F.collect_set("parent_name")).alias("groups")
    )




def seat_counts_from_accounts(
    accounts: DataFrame, memberships: DataFrame, user_groups: DataFrame, prefix: str = "stash-"
) -> DataFrame:
    """Seats in use per product, counted from accounts and memberships; every product appears."""
    spark = accounts.sparkSession
    codehost = _licensed_accounts(accounts, memberships, user_groups, prefix).select(
        F.lit("codehost").alias("product"), "lower_user_name"
    )
    active_tracker = accounts.where((F.col("app") == "tracker") & (F.col("active") == "T")).select(
        "directory_id", "lower_user_name"
    )
    tm = memberships.where((F.col("app") == "tracker") & F.col("parent_name").isin(*TRACKER_SEAT_GROUPS)).select(
        "directory_id", F.col("lower_child_name").alias("lower_user_name"), F.col("parent_name").alias("product")
    )
    tracker = tm.join(active_tracker, ["directory_id", "lower_user_name"], "left_semi").select("product", "lower_user_name")
    wiki = accounts.where((F.col("app") == "wiki") & (F.col("active") == "T")).select(
        F.lit("wiki").alias("product"), "lower_user_name"
    )
    counts = codehost.unionByName(tracker).unionByName(wiki).groupBy("product").agg(
        F.count_distinct("lower_user_name").alias("seats")
    )
    products = spark.createDataFrame([(p,) for p in ("codehost", *TRACKER_SEAT_GROUPS, "wiki")], "product string")
    return products.join(counts, "product", "left").select("product", F.coalesce("seats", F.lit(0)).alias("seats"))


def seat_utilization(
    accounts: DataFrame, memberships: DataFrame, user_groups: DataFrame, as_of: dt.datetime, days: int = 60, prefix: str = "stash-"
) -> DataFrame:
    """Per directory: licensed seats used recently, idle, or never logged in."""
    lic = _licensed_accounts(accounts, memberships, user_groups, prefix).select(
        "directory_id", "lower_user_name", last_login(F.col("attributes")).alias("last_login")
    )
    per_user = lic.groupBy("directory_id", "lower_user_name").agg(F.max("last_login").alias("last_login"))
    limit = cutoff(as_of, days)
    return per_user.groupBy("directory_id").agg(
        F.count(F.lit(1)).alias("licensed"),
        F.count(F.when(F.col("last_login") >= limit, 1)).alias("recent"),
        F.count(F.when(F.col("last_login") < limit, 1)).alias("idle"),
        F.count(F.when(F.col("last_login").isNull(), 1)).alias("never"),
    )


def seats_after_revocation(
    accounts: DataFrame, memberships: DataFrame, user_groups: DataFrame, as_of: dt.datetime, days: int = 60, prefix: str = "stash-"
) -> DataFrame:
    """Licensed seats per directory now and after the planned inactivity revocations."""
    now = seat_utilization(accounts, memberships, user_groups, as_of, days, prefix).select(
        "directory_id", F.col("licensed").alias("licensed_now")
    )
    inactive = inactive_licensed_users(accounts, memberships, user_groups, as_of, None, days, prefix, keep_directory=True)
    revoked = inactive.groupBy("directory_id").agg(F.count_distinct("user_name").alias("revoked"))
    out = now.join(revoked, "directory_id", "left").withColumn("revoked", F.coalesce("revoked", F.lit(0)))
    return out.select("directory_id", "licensed_now", "revoked", (F.col("licensed_now") - F.col("revoked")).alias("licensed_after"))


def departed_user_holdings(
    accounts: DataFrame,
    projects: DataFrame,
    spaces: DataFrame,
    permissions: DataFrame,
    user_mapping: DataFrame,
    memberships: DataFrame,
    prefix: str = "stash-",
) -> DataFrame:
    """Project leads, space admin grants and license groups still held by people whose every account is deactivated."""
    departed = accounts.groupBy("lower_user_name").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("active") == "F", 1)).alias("f")
    ).where(F.col("n") == F.col("f")).select(F.col("lower_user_name").alias("user"))
    leads = unarchived_projects(projects).select(
        F.lower("lead").alias("user"), F.lit("project_lead").alias("kind"), F.col("pkey").alias("item")
    )
    live_spaces = spaces.where(~F.coalesce(F.col("status") == "ARCHIVED", F.lit(False))).select("space_id", "spacekey")
    grants = permissions.where(F.col("perm_type") == ADMIN_PERMISSION).select("space_id", F.col("perm_user_key").alias("user_key"))
    admins = grants.join(user_mapping.select("user_key", "username"), "user_key").join(live_spaces, "space_id").select(
        F.lower("username").alias("user"), F.lit("space_admin").alias("kind"), F.col("spacekey").alias("item")
    )
    groups = memberships.where((F.col("app") == "codehost") & F.col("parent_name").startswith(prefix)).select(
        F.col("lower_child_name").alias("user"), F.lit("license_group").alias("kind"), F.col("parent_name").alias("item")
    )
    holdings = leads.unionByName(admins).unionByName(groups)
    return holdings.join(departed, "user", "left_semi").distinct()


def duplicate_directory_accounts(accounts: DataFrame) -> DataFrame:
    """People with accounts in two or more directories of one application."""
    return accounts.groupBy("app", "lower_user_name").agg(
        F.array_sort(F.collect_set("directory_id")).alias("directories"),
        F.count(F.lit(1)).alias("accounts"),
        F.count(F.when(F.col("active") == "T", 1)).alias("active_accounts"),
    ).where(F.size("directories") >= 2)


_DECIMAL = r"^-?[0-9]+\z"


def _account_problems() -> Column:
    """All problems of one account, as structs ``problem, value``."""
    logins = F.filter("attributes", lambda x: x["name"] == LOGIN_ATTRIBUTE)
    unread = F.filter(logins, lambda x: ~F.coalesce(x["value"].rlike(_DECIMAL), F.lit(False)))
    problem = lambda name, value=F.lit(None): F.struct(F.lit(name).alias("problem"), value.cast("string").alias("value"))
    single = F.array(
        F.when(F.col("active").isNull() | ~F.col("active").isin("T", "F"), problem("bad_active_flag", F.col("active"))),
        F.when((F.col("app") == "codehost") & (F.size(logins) == 0), problem("missing_login")),
        F.when(F.col("display_name").isNull(), problem("missing_display_name")),
    )
    return F.array_distinct(F.concat(F.array_compact(single), F.transform(unread, lambda x: problem("bad_login_value", x["value"]))))


def account_problems(accounts: DataFrame) -> DataFrame:
    """Quarantine rows: accounts whose flag, login attributes or display name cannot be relied on."""
    return accounts.select("user_id", "app", F.explode(_account_problems()).alias("p")).select("user_id", "app", "p.*")


def clean_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts without any problem, with ``active`` as a boolean."""
    return accounts.where(F.size(_account_problems()) == 0).withColumn("active", F.col("active") == "T")
