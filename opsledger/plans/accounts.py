"""Account jobs: role flags, dashboard entitlements, username lookup and bulk
registration of sign-up requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.roles import role_flags, role_grants
from ..operators.ids import next_id_after
from ..operators.maintenance import insert_unique, lookup_by_key
from ..schemas import ACCOUNTS, REFUSED_REQUESTS
from ..session import ensure_checkpoint_dir, new_run_folder
from ..sources.tables import VersionedTable, read_table, write_side_output


def flags(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", "username",
                           *[col.alias(name) for name, col in role_flags("role").items()])


def entitlements(accounts: DataFrame) -> DataFrame:
    """(id, username, domain) per granted dashboard.  The grant table has six
    rows, so it is broadcast and the join runs inside each scan task."""
    grants = role_grants(accounts.sparkSession)
    keyed = accounts.withColumn("role_key", F.lower(F.col("role")))
    return (keyed.join(F.broadcast(grants), "role_key", "inner")
            .select("id", "username", "domain"))


def lookup(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    found = lookup_by_key(accounts, requests.select("request_id", "username"), "username", "username",
                          {"id": "account_id", "role": "account_role"})
    return found.select("request_id", "username", "account_id", "account_role")


def register(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new accounts table, refused requests).  New ids are consecutive in
    request order from one above the largest existing id."""
    start = next_id_after(accounts)
    table, refused = insert_unique(accounts.select(*ACCOUNTS.fieldNames()),
                                   requests.select("request_id", "username", "password_hash", "role"),
                                   key="username", order="request_id", start=start)
    return table, refused


def _settled(events: DataFrame) -> DataFrame:
    """Decide which updates take effect, given ``accepted`` as decided so far.

    An update is refused if another account holds its username at that moment.  All decisions
    up to the first wrong one are right, and so is the next after this step."""
    ended = F.min(F.when(F.col("accepted"), F.col("moment"))).over(
        Window.partitionBy("id").orderBy(F.desc("moment")).rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy("username").orderBy("moment").rowsBetween(Window.unboundedPreceding, -1)
    holder = F.last(F.when(F.col("accepted"), F.struct("id", "ended")), ignorenulls=True).over(earlier)
    taken = (F.col("username").isNotNull() & F.coalesce(F.col("holder.id") != F.col("id"), F.lit(False))
             & F.coalesce(F.col("holder.ended") > F.col("moment"), F.lit(True)))
    return (events.withColumn("ended", F.least(ended, "deleted")).withColumn("holder", holder)
            .withColumn("changed", F.col("accepted") == taken).withColumn("accepted", ~taken)
            .select(*events.columns, "changed"))


def change_accounts(accounts: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply account changes in the order of ``request_id``: (accounts, refused, void requests).

    A request sets ``username``, ``password_hash`` and ``role`` of account ``id``, or deletes it if the role is
    null.  It is refused if another account has the username at that moment, and void if there is no
    such account any more.  Usernames of ``accounts`` must be unique.

    Whether a username is free depends on earlier decisions.  All requests are decided at once, again and
    again until nothing changes; that takes as many steps as decisions hang on one another in a row."""
    ensure_checkpoint_dir(accounts.sparkSession)
    moment = F.struct(F.lit(1).alias("kind"), F.col("request_id").alias("at"))
    deletions = requests.where("role is null").groupBy("id").agg(F.min(moment).alias("deleted"))
    named = (requests.join(accounts.select("id"), "id").withColumn("moment", moment)
             .join(deletions, "id", "left"))
    live = named.where("role is not null and (deleted is null or moment < deleted)")
    columns = ["id", "username", "password_hash", "role", "moment", "deleted"]
    start = F.struct(F.lit(0).alias("kind"), F.lit(0).cast("long").alias("at"))
    events = (accounts.withColumn("moment", start).join(deletions, "id", "left").select(*columns)
              .unionByName(live.select(*columns)).withColumn("accepted", F.lit(True)))
    while True:
        decided = _settled(events).checkpoint()
        events = decided.drop("changed")
        if decided.where("changed").isEmpty():
            break
    last = events.where("accepted and deleted is null").groupBy("id").agg(
        F.max(F.struct("moment", "username", "password_hash", "role")).alias("row"))
    refused = events.where("not accepted").select(F.col("moment.at").alias("request_id"),
                                                  F.lit("username_exists").alias("reason"))
    done = live.select("request_id").unionByName(named.where("moment = deleted").select("request_id"))
    void = requests.select("request_id").join(done, "request_id", "left_anti").withColumn(
        "reason", F.lit("no_such_account"))
    return last.select("id", "row.username", "row.password_hash", "row.role"), refused, void


def run_account_changes(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply account changes, store the new table as a version, and report what had no effect."""
    spark = accounts.sparkSession
    run = new_run_folder(spark, "account_changes")
    table, refused, void = change_accounts(accounts, requests)
    write_side_output(refused, f"{run}/refused_requests")
    write_side_output(void, f"{run}/void_requests")
    stored = VersionedTable(spark, f"{run}/tables/accounts", ACCOUNTS)
    return stored.read(stored.write(table))


def account_role_flags(spark: SparkSession, root: str) -> DataFrame:
    """Per account: is_cybersecurity, is_data_science, is_it_operations."""
    return flags(read_table(spark, root, "accounts"))


def role_entitlements(spark: SparkSession, root: str) -> DataFrame:
    """Which domain dashboards each account may open."""
    return entitlements(read_table(spark, root, "accounts"))


def account_lookup(spark: SparkSession, root: str) -> DataFrame:
    """For every sign-up request, the account with exactly the same username."""
    return lookup(read_table(spark, root, "signup_requests"), read_table(spark, root, "accounts"))


def account_registration(spark: SparkSession, root: str) -> DataFrame:
    """Register sign-up requests as accounts; refused requests go to a side
    output and the new table is written as a new version."""
    run = new_run_folder(spark, "account_registration")
    table, refused = register(read_table(spark, root, "accounts"),
                              read_table(spark, root, "signup_requests"))
    write_side_output(refused.select(*REFUSED_REQUESTS.fieldNames()), f"{run}/refused_requests")
    stored = VersionedTable(spark, f"{run}/tables/accounts", ACCOUNTS)
    return stored.read(stored.write(table))


ROLE_FLAGS_SQL = """
SELECT id, username,
       coalesce(lower(role) = 'cybersecurity', false) AS is_cybersecurity,
       coalesce(lower(role) = 'data science', false) AS is_data_science,
       coalesce(lower(role) = 'it operations', false) AS is_it_operations
FROM accounts
"""

ENTITLEMENTS_SQL = """
SELECT a.id, a.username, g.domain
FROM accounts a JOIN (VALUES ('admin', 'Cybersecurity'), ('admin', 'Data Science'), ('admin', 'IT Operations'),
                             ('cybersecurity', 'Cybersecurity'), ('data science', 'Data Science'),
                             ('it operations', 'IT Operations')) g(role_key, domain)
  ON lower(a.role) = g.role_key
"""

LOOKUP_SQL = """
SELECT r.request_id, r.username, a.id AS account_id, a.role AS account_role
FROM signup_requests r LEFT JOIN accounts a ON a.username = r.username
"""

REGISTRATION_SQL = """
WITH firsts AS (
  SELECT username, min(request_id) AS first_request FROM signup_requests
  WHERE username IS NOT NULL GROUP BY 1
), accepted AS (
  SELECT r.* FROM signup_requests r JOIN firsts f ON r.request_id = f.first_request
  WHERE r.username NOT IN (SELECT username FROM accounts WHERE username IS NOT NULL)
)
SELECT id, username, password_hash, role FROM accounts
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM accounts) + row_number() OVER (ORDER BY request_id) AS id,
       username, password_hash, role
FROM accepted
"""
