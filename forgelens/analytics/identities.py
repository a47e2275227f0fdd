"""Identity resolution across logins, emails and accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
)

from forgelens import entities
from forgelens.functions.times import time_bucket
from forgelens.operators.components import connected_components
from forgelens.operators.keys import skew_join
from forgelens.operators.ordered import ChunkedWindow
from forgelens.session import materialize


def build_login_history(docs: DataFrame) -> DataFrame:
    """Return each account's logins with first and last seen times, a ``version``, and a flag for shared logins."""
    account_logins = materialize(
        entities.extract_account_occurrences(docs, "login")
        .filter(isnotnull("login"))
        .groupBy(col("id").alias("account_id"), "login")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    history_window = ChunkedWindow(
        ["account_id"], ["first_seen", "login"], time_bucket(col("first_seen"))
    )
    current_logins = account_logins.groupBy("account_id").agg(
        F.max(struct("last_seen", "first_seen", "login")).alias("current")
    )
    shared_flags = account_logins.groupBy("login").agg((count("*") > 1).alias("shared"))
    versioned_logins = history_window.with_running_sum(account_logins, version=lit(1))
    return skew_join(
        skew_join(versioned_logins, current_logins, "account_id"), shared_flags, "login"
    ).select(
        *account_logins.columns,
        col("version").cast("int"),
        (col("login") == col("current.login")).alias("is_current"),
        "shared",
    )


def resolve_identities(docs: DataFrame) -> DataFrame:
    """Map each author email to its group of emails and accounts, linked transitively through commits."""
    email = lower(trim("commit.author.email")).alias("email")
    commit_authors = docs.select(
        email, col("author.id").alias("account"), "sha"
    ).filter(col("email") != "")
    email_accounts = materialize(commit_authors.select("email", "account").distinct())

    # Link each email to its account's minimum email, so single-email accounts contribute no edges.
    canonical_emails = (
        email_accounts.dropna().groupBy("account").agg(F.min("email").alias("anchor"))
    )
    edges = (
        skew_join(email_accounts, canonical_emails, "account")
        .selectExpr("email AS a", "anchor AS b")
        .filter("a != b")
    )
    components = connected_components(edges).toDF("email", "group")

    def with_group(df: DataFrame) -> DataFrame:
        return df.join(components, "email", "left").withColumn(
            "group", coalesce("group", "email")
        )

    emails = with_group(email_accounts.select("email").distinct())
    accounts = with_group(canonical_emails.withColumnRenamed("anchor", "email"))
    group_stats = (
        emails.groupBy("group")
        .agg(F.min("email").alias("group_email"), count("*").alias("group_emails"))
        .join(
            accounts.groupBy("group").agg(
                count("*").alias("group_accounts"), F.min("account").alias("account_id")
            ),
            "group",
            "left",
        )
        .join(
            with_group(commit_authors)
            .groupBy("group")
            .agg(count_distinct("sha").alias("group_commits")),
            "group",
        )
    )
    return (
        skew_join(emails, group_stats, "group")
        .drop("group")
        .fillna({"group_accounts": 0})
    )
