"""Compare graph operators with brute-force results. Small block sizes exercise the code paths for large graphs."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from random import Random

import pytest

from forgelens.analytics import queries, sql
from forgelens.analytics.forks import (
    build_commit_intervals,
    join_overlapping_intervals,
    compute_commit_overlap,
)
from forgelens.analytics.history import first_parent_depths, reachability_from_head
from forgelens.operators.chains import follow_links
from forgelens.operators.components import connected_components
from forgelens.operators.frames import create_small_df
from forgelens.operators.pagerank import pagerank
from forgelens.session import sql_settings
from forgelens.sources.archive import read_dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    commit,
    make_dataframe,
    read_archive,
    tuples,
    write_archive,
)


def brute_force_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def brute_force_pagerank(weights, iterations=20):
    nodes = sorted({node for edge in weights for node in edge})
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [
        (node, scores[node], sum(target == node for _, target in weights))
        for node in nodes
    ]


@pytest.fixture(scope="module")
def tangled_history(tmp_path_factory):
    """Write an archive of synthetic repositories whose commit timestamps are unrelated to topological order."""
    rng = Random(2)
    topologies = {
        "line": lambda n: [n - 1] if n else [],
        "ring": lambda n: [(n - 1) % 60 if n < 60 else n - 1],
        "star": lambda n: [0],
        "second-parents": lambda n: ["gone", n - 1],
        "braid": lambda n: [
            n - rng.randint(1, 6) for _ in range(rng.choice([1, 1, 2, 3]))
        ],
    }

    def make_timestamp(n):
        return str(
            datetime(2024, 1, 1)
            + timedelta(hours=2000 if n == 149 else rng.randint(0, 1000))
        )

    rows = [
        commit(str(n), repo, make_timestamp(n), parents=map(str, get_parents(n)))
        for repo, get_parents in topologies.items()
        for n in range(150)
    ]
    return write_archive(tmp_path_factory.mktemp("tangled"), commit_docs=rows)


def test_depths_across_blocks(spark, tangled_history):
    depths_df = first_parent_depths(
        read_dataset(spark, tangled_history, "commit_docs"), block_size=16
    )
    assert_matches_sql(depths_df, tangled_history, sql.FIRST_PARENT_DEPTHS)


def test_reachability_across_blocks(spark, tangled_history):
    statuses_df = reachability_from_head(
        read_dataset(spark, tangled_history, "commit_docs"), block_size=64
    )
    assert_matches_sql(statuses_df, tangled_history, sql.REACHABILITY)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (first_parent_depths, sql.FIRST_PARENT_DEPTHS),
        (reachability_from_head, sql.REACHABILITY),
    ],
    ids=["depths", "reachability"],
)
def test_history_reports_handle_skewed_repository_sizes(
    spark, awkward_archive, monkeypatch, report, statement
):
    monkeypatch.setattr("forgelens.operators.keys.MAX_BROADCAST_KEYS", 0)
    large_input_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with sql_settings(spark, large_input_conf):
        result_df = report(
            read_dataset(spark, awkward_archive, "commit_docs"), block_size=200
        )
        assert_matches_sql(result_df, awkward_archive, statement)


def test_block_with_only_root_commits(spark):
    commits_df = make_dataframe(spark, "commit_docs", [commit("a"), commit("b")])
    assert tuples(reachability_from_head(commits_df), "sha", "status") == [
        ("a", "unreached"),
        ("b", "mainline"),
    ]
    assert tuples(
        first_parent_depths(commits_df), "root_sha", "depth", "truncated"
    ) == [("a", 0, False), ("b", 0, False)]


def test_follow_links_tracks_converging_and_cyclic_walks_separately(spark):
    links_df = create_small_df(
        spark,
        [(n, n + 1) for n in range(99)] + [(99, 30), (-1, 95)],
        "node int, next int",
    )
    starts_df = create_small_df(
        spark, [("long", 0), ("joining", -1), ("alone", 500)], "walk string, node int"
    )
    paths = {
        "long": range(100),
        "joining": [-1, *range(95, 100), *range(30, 95)],
        "alone": [500],
    }
    expected = [
        (walk, node, step)
        for walk, path in paths.items()
        for step, node in enumerate(path)
    ]
    assert tuples(follow_links(links_df, starts_df)) == sorted(expected)


@pytest.mark.parametrize("edge_count", [None, 700])
def test_components_across_blocks(spark, edge_count):
    rng = Random(3)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1000, 1200)]
    edges += [(rng.randint(2000, 2300), rng.randint(2000, 2300)) for _ in range(200)]
    nodes_by_component = defaultdict(set)
    result_df = connected_components(
        create_small_df(spark, edges, "a int, b int"),
        block_size=40,
        edge_count=edge_count,
    )
    for node, component in tuples(result_df):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == brute_force_components(
        edges
    )


def test_pagerank_with_sliced_hubs_and_partial_final_iteration_batch(spark):
    rng = Random(4)
    sources = [rng.choice([0, rng.randint(0, 20)]) for _ in range(150)]
    weights = {(source, rng.randint(0, 40)): rng.randint(1, 5) for source in sources}
    edges_df = create_small_df(
        spark,
        [(*edge, weights[edge]) for edge in weights],
        "source int, target int, weight int",
    )
    assert_same_rows(
        tuples(pagerank(edges_df, iterations=7, edges_per_slice=4)),
        brute_force_pagerank(weights, 7),
    )


def test_commit_overlap_across_tiles(spark, awkward_archive):
    overlap_df = compute_commit_overlap(
        read_dataset(spark, awkward_archive, "commit_docs"), tile_size=2
    )
    assert_matches_sql(overlap_df, awkward_archive, sql.SHARED_COMMITS)


def test_commit_overlap_with_random_commit_sets(spark):
    rng = Random(5)
    shas_by_repo = {
        f"r{n}": set(rng.sample(range(40), rng.randint(1, 25))) for n in range(12)
    }
    fetches = sorted(
        (rng.randint(1, 3), repo, sha)
        for repo in shas_by_repo
        for sha in shas_by_repo[repo]
    )
    first_repo_by_sha = {sha: repo for _, repo, sha in reversed(fetches)}
    expected = []
    for a, b in combinations(sorted(shas_by_repo), 2):
        if credited_repos := [
            first_repo_by_sha[sha] for sha in shas_by_repo[a] & shas_by_repo[b]
        ]:
            jaccard = len(credited_repos) / len(shas_by_repo[a] | shas_by_repo[b])
            expected.append(
                (
                    a,
                    b,
                    len(credited_repos),
                    jaccard,
                    credited_repos.count(a),
                    credited_repos.count(b),
                )
            )
    commits_df = make_dataframe(
        spark,
        "commit_docs",
        [commit(str(sha), repo, f"2024-03-0{day}") for day, repo, sha in fetches],
    )
    assert_same_rows(
        tuples(compute_commit_overlap(commits_df, tile_size=5)), sorted(expected)
    )


def test_interval_join_yields_about_one_row_per_nested_fork_pair(spark):
    fork_count = 300
    sha_expr = "explode(transform(sequence(0, id), n -> string(n))) AS sha"
    commits_df = spark.range(fork_count).selectExpr(
        "string(id) AS repo", sha_expr, f"{fork_count} - id AS fetched_at"
    )
    pair_count = fork_count * (fork_count - 1) // 2
    assert (
        join_overlapping_intervals(
            build_commit_intervals(commits_df), tile_size=100
        ).count()
        == pair_count + fork_count
    )
    assert (
        compute_commit_overlap(commits_df)
        .filter("shared = 1 + least(int(repo_a), int(repo_b))")
        .count()
        == pair_count
    )


def test_committer_influence(spark, archive):
    commit_rows = sorted(
        read_archive(archive, "commit_docs"),
        key=lambda row: (row["fetched_at"], row["repo"]),
    )
    weights = Counter()
    for row in {row["sha"]: row for row in reversed(commit_rows)}.values():
        author = row["author"] or {}
        committer = row["committer"] or {}
        edge = (author.get("id"), committer.get("id"))
        if None not in edge and edge[0] != edge[1] and committer["login"] != "web-flow":
            weights[edge] += 1
    assert_same_rows(
        tuples(queries.committer_influence(spark, archive)),
        brute_force_pagerank(weights),
    )


def test_author_identity_groups(spark, archive):
    shas_by_email, edges = defaultdict(set), []
    for row in read_archive(archive, "commit_docs"):
        email = (
            (((row["commit"] or {}).get("author") or {}).get("email") or "")
            .strip(" ")
            .lower()
        )
        if email:
            shas_by_email[email].add(row["sha"])
            account = (row["author"] or {}).get("id")
            edges.append((email, email if account is None else account))
    expected = []
    for component in brute_force_components(edges):
        emails, accounts = (
            component & shas_by_email.keys(),
            component - shas_by_email.keys(),
        )
        commits = set().union(*(shas_by_email[email] for email in emails))
        group_stats = (
            min(emails),
            len(emails),
            len(accounts),
            min(accounts, default=None),
            len(commits),
        )
        expected += [(email, *group_stats) for email in emails]
    assert tuples(queries.author_identity_groups(spark, archive)) == sorted(expected)
