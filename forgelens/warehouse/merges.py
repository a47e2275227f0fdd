"""Current-state tables maintained by idempotent batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
)

from forgelens import entities
from forgelens.sources.store import Store, Table

CURRENT_ISSUES = Table(
    "current_issues",
    """id bigint, repo string, number bigint, title string, state string, comments bigint,
    updated_at timestamp_ntz, closed_at timestamp_ntz, first_batch int, last_batch int""",
    key=("id",),
)

REPOSITORIES = Table(
    "repositories",
    """id bigint, full_name string, private boolean, stargazers_count bigint, owner_login string,
    first_seen timestamp_ntz, last_seen timestamp_ntz, former_names array<string>""",
    key=("id",),
)


def merge_current_issues(warehouse: Store, docs: DataFrame, batch_id: int) -> int:
    """Upsert a batch of issue documents and return the number of issues inserted or updated.

    Only a strictly newer revision replaces a stored one, so late-arriving older revisions are ignored.
    """
    incoming_df = entities.get_latest_revisions(
        docs, "repo", "number", "title", "state", "comments", "closed_at"
    )
    with warehouse.transaction() as txn:
        existing_df = txn.read(CURRENT_ISSUES, among=docs.select("id"))
        changes_df = (
            incoming_df.join(
                existing_df.selectExpr("id", "updated_at AS stored_at", "first_batch"),
                "id",
                "left",
            )
            .filter(isnull("stored_at") | (col("updated_at") > col("stored_at")))
            .withColumns(
                {
                    "first_batch": coalesce("first_batch", lit(batch_id)),
                    "last_batch": lit(batch_id),
                }
            )
        )
        return txn.upsert(CURRENT_ISSUES, changes_df).rows


def merge_repositories(warehouse: Store, docs: DataFrame) -> int:
    """Upsert repository metadata and return the number of distinct repositories in the batch.

    Batches can be merged in any order. All attributes come from the latest fetch, and every other
    name a repository has had is kept in ``former_names``.
    """
    attribute_cols = ["full_name", "private", "stargazers_count", "owner_login"]
    incoming_df = docs.withColumns(
        {
            "owner_login": col("owner.login"),
            "first_seen": col("fetched_at"),
            "last_seen": col("fetched_at"),
            "former_names": array().cast("array<string>"),
        }
    ).select(*REPOSITORIES.columns)
    with warehouse.transaction() as txn:
        merged_df = (
            incoming_df.union(txn.read(REPOSITORIES, among=docs.select("id")))
            .withColumn("name", explode(array_append("former_names", col("full_name"))))
            .groupBy("id")
            .agg(
                F.max(struct("last_seen", *attribute_cols)).alias("latest"),
                F.min("first_seen").alias("first_seen"),
                collect_set("name").alias("names"),
            )
        )
        former_names = sort_array(array_remove("names", col("latest.full_name"))).alias(
            "former_names"
        )
        return txn.upsert(
            REPOSITORIES, merged_df.select("id", "latest.*", "first_seen", former_names)
        ).rows
