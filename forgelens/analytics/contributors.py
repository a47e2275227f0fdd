"""Contributor metrics: author and committer activity, commit concentration and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    grouping,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    max_by,
    months_between,
    posexplode,
    sequence,
    struct,
    when,
)

from forgelens import entities
from forgelens.functions.names import owner_of
from forgelens.functions.times import DateRange, day_of, month_of
from forgelens.operators.frames import create_small_df, union_by_name
from forgelens.operators.keys import skew_join
from forgelens.operators.pagerank import pagerank
from forgelens.session import materialize
from forgelens.warehouse.models import count_human_commits


def rank_monthly_committers(docs: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return the top human committers per repository and author month. Ties share a rank and are all included.

    Ranks are computed from a histogram of commit counts per login. A group of n commits has fewer than
    sqrt(2n) distinct counts, which bounds the window partition size regardless of the number of logins.
    """
    commits = entities.deduplicate_commits(
        docs, committer_id="committer.id", month=month_of("commit.author.date")
    )
    users = entities.get_distinct_accounts(docs, "login", "type")
    commit_counts = count_human_commits(
        commits.filter(isnotnull("month")), users, per=["repo", "month"]
    )
    commit_counts = materialize(commit_counts.withColumnRenamed("count", "commits"))
    repo_month_window = Window.partitionBy("repo", "month")
    higher_ranked_count = F.sum("logins").over(
        repo_month_window.orderBy(desc("commits"))
    ) - col("logins")
    total_commits = F.sum(col("logins") * col("commits")).over(repo_month_window)
    top_ranks = (
        commit_counts.groupBy("repo", "month", "commits")
        .agg(count("*").alias("logins"))
        .withColumns(
            {"place": higher_ranked_count + 1, "share": col("commits") / total_commits}
        )
        .filter(col("place") <= max_rank)
    )
    top_committers = skew_join(commit_counts, top_ranks, ["repo", "month", "commits"])
    return top_committers.select(
        "repo", "month", "login", "commits", col("place").cast("int"), "share"
    )


def compute_commit_concentration(docs: DataFrame) -> DataFrame:
    """Compute the minimum number of committers that account for 50% and 80% of each repository's human commits.

    As in `rank_monthly_committers`, logins are grouped into a histogram by commit count.
    """
    commits = entities.deduplicate_commits(docs, committer_id="committer.id")
    commit_counts = count_human_commits(
        commits, entities.get_distinct_accounts(docs, "login", "type")
    )
    repo_window = Window.partitionBy("repo")
    count_desc_window = repo_window.orderBy(desc("count"))
    bucket_commits = col("logins") * col("count")
    histogram = (
        commit_counts.groupBy("repo", "count")
        .agg(count("*").alias("logins"), F.min("login").alias("first_login"))
        .withColumns(
            {
                "total": F.sum(bucket_commits).over(repo_window),
                "commits_before": F.sum(bucket_commits).over(count_desc_window)
                - bucket_commits,
                "logins_before": F.sum("logins").over(count_desc_window)
                - col("logins"),
            }
        )
    )

    def count_logins_to_cover(percent: int) -> Column:
        scaled_shortfall = col("total") * percent - col("commits_before") * 100
        logins_needed = (
            call_function("div", scaled_shortfall - 1, col("count") * 100) + 1
        )
        return F.min(
            when(
                (scaled_shortfall > 0) & (logins_needed <= col("logins")),
                col("logins_before") + logins_needed,
            )
        )

    return histogram.groupBy("repo").agg(
        F.max("total").alias("commits"),
        F.sum("logins").alias("committers"),
        max_by("first_login", "count").alias("top_login"),
        (F.max("count") / F.max("total")).alias("top_share"),
        count_logins_to_cover(50).alias("half_committers"),
        count_logins_to_cover(80).alias("most_committers"),
    )


def count_commits_by_role(docs: DataFrame) -> DataFrame:
    """Count commits authored, committed, self-committed and committed for others, per repository and account."""
    commits = entities.deduplicate_commits(
        docs, author_id="author.id", committer_id="committer.id"
    )
    is_committer = col("role") == 1
    is_self_committed = col("author_id") == col("committer_id")
    role_conditions = {
        "authored": ~is_committer,
        "committed": is_committer,
        "self_committed": is_committer & is_self_committed,
        "applied_for_others": is_committer & ~is_self_committed,
    }
    role_counts = (
        commits.select(
            "*", posexplode(array("author_id", "committer_id")).alias("role", "id")
        )
        .filter(isnotnull("id"))
        .groupBy("repo", "id")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in role_conditions.items()
            )
        )
    )
    counts_with_login = skew_join(
        role_counts, entities.get_distinct_accounts(docs, "login"), "id"
    )
    return counts_with_login.select(
        "repo", col("id").alias("account_id"), "login", *role_conditions
    )


def committer_class_rollup(docs: DataFrame) -> DataFrame:
    """Roll up commits by committer class per repository, per owner and overall. Rankings only use ``human`` commits."""
    commit_counts = (
        entities.deduplicate_commits(docs, id="committer.id")
        .groupBy("repo", "id")
        .count()
    )
    class_conditions = {
        "unlinked": isnull("id"),
        "web_flow": col("login") == entities.SYSTEM_LOGIN,
        "human": entities.is_human(),
        "bot": col("type") == "Bot",
        "other": lit(True),
    }
    first_match = coalesce(
        *(when(condition, name) for name, condition in class_conditions.items())
    )
    level = (
        when(grouping("owner") == 1, "all")
        .when(grouping("repo") == 1, "owner")
        .otherwise("repo")
    )
    totals = (
        skew_join(
            commit_counts,
            entities.get_distinct_accounts(docs, "login", "type"),
            "id",
            "left",
        )
        .withColumns({"owner": owner_of(col("repo")), "class": first_match})
        .rollup("owner", "repo")
        .agg(
            level.alias("level"),
            F.sum("count").alias("commits"),
            *(
                F.sum(when(col("class") == name, col("count"))).alias(name)
                for name in class_conditions
            ),
            count_distinct("id").alias("committers"),
        )
    )
    # A rollup over empty input has no grand total row, so add a placeholder for it.
    with_grand_total = union_by_name(
        [totals, create_small_df(docs.sparkSession, [("all",)], "level string")]
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ["commits", *class_conditions, "committers"]
    )
    return with_grand_total.groupBy("level", "owner", "repo").agg(*sum_exprs).fillna(0)


def compute_cohort_retention(docs: DataFrame) -> DataFrame:
    """Compute monthly author retention per repository, with cohorts defined by first active month."""
    commits = entities.deduplicate_commits(
        docs, author_id="author.id", month=month_of("commit.committer.date")
    )
    # Each author has one entry per month, so set and window sizes are bounded by the number of months.
    author_months = (
        commits.dropna()
        .groupBy("repo", "author_id")
        .agg(collect_set("month").alias("months"))
    )
    cohort_activity = (
        author_months.select(
            "repo",
            array_min("months").alias("cohort"),
            explode("months").alias("month"),
        )
        .groupBy(
            "repo",
            "cohort",
            months_between("month", "cohort").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("authors"))
        .withColumn(
            "cohort_size", F.max("authors").over(Window.partitionBy("repo", "cohort"))
        )
    )
    return cohort_activity.withColumn("retention", col("authors") / col("cohort_size"))


def count_rolling_authors(
    docs: DataFrame, dates: DateRange, window_days: int = 30
) -> DataFrame:
    """Compute commit counts and exact distinct author counts over a trailing window, per owner and date.

    Each active day opens an interval that ends when that day leaves the window or the author is next active. An
    author's intervals never overlap, so the distinct count is a running sum and input rows are not exploded per day.
    """
    commits = entities.deduplicate_commits(
        docs, author_id="author.id", day=day_of("commit.committer.date")
    ).dropna()
    daily_activity = commits.groupBy(
        owner_of(col("repo")).alias("owner"), "author_id", "day"
    ).count()
    expiry_date = date_add("day", window_days)
    interval_end = least(
        expiry_date,
        lead("day").over(Window.partitionBy("owner", "author_id").orderBy("day")),
    )

    def build_delta(
        effective_date: Column, commit_delta: Column, author_delta: int
    ) -> Column:
        return struct(
            effective_date.alias("since"),
            commit_delta.alias("commits"),
            lit(author_delta).alias("authors"),
        )

    deltas = [
        build_delta(col("day"), col("count"), 1),
        build_delta(expiry_date, -col("count"), 0),
        build_delta(col("handover"), lit(0), -1),
    ]
    date_window = Window.partitionBy("owner").orderBy("since")
    count_cols = ["commits", "authors"]
    running_totals = (
        daily_activity.withColumn("handover", interval_end)
        .select("owner", inline(array(*deltas)))
        .groupBy("owner", "since")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "owner",
            greatest("since", lit(dates.first)).alias("first"),
            least(date_sub(lead("since").over(date_window), 1), lit(dates.last)).alias(
                "last"
            ),
            *(F.sum(name).over(date_window).alias(name) for name in count_cols),
        )
    )
    active_intervals = running_totals.filter(
        (col("commits") > 0) & (col("first") <= col("last"))
    )
    return active_intervals.select(
        "owner", explode(sequence("first", "last")).alias("date"), *count_cols
    )


def compute_committer_pagerank(docs: DataFrame) -> DataFrame:
    """Compute PageRank on the author-to-committer graph, with each account's in-degree as ``authors``."""
    commits = entities.deduplicate_commits(
        docs, source="author.id", target="committer.id", login="committer.login"
    )
    is_committed_by_other = (col("source") != col("target")) & ~col("login").eqNullSafe(
        entities.SYSTEM_LOGIN
    )
    edges = (
        commits.filter(is_committed_by_other)
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return pagerank(edges).toDF("account_id", "score", "authors")
