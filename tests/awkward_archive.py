"""Generate a small archive of edge cases: ties, nulls, cycles, boundary values and malformed text.

All data is synthetic, including the deliberately corrupted lines and pages. Values are drawn from
small pools so that keys collide often.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_archive

REPOS = [
    "acme/api",
    "acme/api",
    "acme/api",
    "Acme/API",
    "acme/web",
    "zoë/ünï",
    "solo",
    "a/b/c",
]
LOGINS = ["ash", "kai", "Kai", "web-flow", "ci[bot]", "émile", "𝒵ed", "ｚed", None]
LABELS = ["bug", "Bug", " bug", "ui", "é", "e\u0301", "", None]
TEXTS = [
    "plain",
    ' padded, "quoted" ',
    "two\nlines\r\n",
    "back\\slash",
    "😀\u2028\u0000",
    "",
    '"repo"',
    None,
]

# Cutoff timestamps used by the jobs, plus one in the daylight saving gap of the test session's time zone.
BOUNDARIES = [
    datetime(*parts)
    for parts in [
        (2023, 7, 1),
        (2023, 8, 1),
        (2024, 1, 1),
        (2024, 3, 10, 2, 30),
        (2024, 3, 15, 12),
        (2024, 3, 31),
        (2024, 5, 1),
        (2024, 5, 29),
        (2024, 5, 31),
        (2024, 6, 1),
        (2024, 6, 27),
        (2024, 6, 29),
        (2024, 6, 30),
        (2024, 7, 1),
    ]
]
TIME_OFFSETS = [timedelta(0)] * 3 + [
    sign * timedelta(**amount)
    for sign in (1, -1)
    for amount in (
        {"microseconds": 1},
        {"minutes": 30},
        {"minutes": 60},
        {"hours": 9},
        {"days": 1},
        {"days": 30},
    )
]

INVALID_TIMESTAMPS = [
    "2024-02-30T10:00:00Z",
    "2024-06-28T24:00:00Z",
    "2024-06-28",
    " 2024-06-28T10:00:00Z",
    "soon",
    "",
    7,
]
NON_OBJECT_LINES = [
    "",
    "   ",
    "[]",
    '"text"',
    "7",
    "null",
    '{"sha": "cut',
    '{"sha": "x"} tail',
    '{"sha":"x"}{"sha":"y"}',
]
NON_OBJECT_LINES += [
    "{'sha': 'x'}",
    '[{"sha": "x"}]',
    '{"sha": "x"}, {"sha": "y"}',
    '{"sha": "x"}], "repo": "r"}',
]
PATHS = [f"2024/06/{day:02d}/data.json" for day in (1, 2, 5, 27, 28)]
PATHS += [
    "2024/02/30/data.json",
    "None/data.json",
    "x/extra.ndjson",
    "x/extra.jsonl",
    "2024/06/01/data.json.bak",
]
PATHS += ["a b+c%20/é.json"]

API = "https://api.forge.example/repos"
FIRST_PAGE_PATHS = {
    "commits": "/commits?since=2024-04-01&until=2024-06-30&per_page=100",
    "issues": "/issues?since=2024-04-01&until=2024-06-30&state=all&per_page=100",
}


class _RecordGenerator(Random):
    def maybe(self, value, probability=0.85):
        return value if self.random() < probability else None

    def moment(self):
        return self.choice(BOUNDARIES) + self.choice(TIME_OFFSETS)

    def several(self, factory, max_count):
        return self.maybe(
            [self.maybe(factory(), 0.9) for _ in range(self.randint(0, max_count))], 0.9
        )

    def deliveries(self, rows, *key_columns):
        """Return shuffled rows with duplicates, where rows that share a key are exact copies."""
        distinct = list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )
        return self.sample(distinct + distinct[::9], len(distinct + distinct[::9]))

    def account(self):
        account_type = self.choice(["User"] * 5 + ["Bot", "Organization", None])
        fields = {
            "id": self.maybe(self.randint(1, 25), 0.9),
            "login": self.choice(LOGINS),
            "type": account_type,
        }
        return self.maybe(
            {
                **fields,
                "site_admin": self.choice([True, False, None]),
                "url": self.choice(TEXTS),
            }
        )

    def person(self):
        email = self.choice(
            ["{}@x.example", " {}@X.example ", "\t{}@x.example", "", "  "]
        ).format(self.randint(1, 150))
        return self.maybe(
            {"email": self.maybe(email, 0.4), "date": self.maybe(self.moment(), 0.95)},
            0.95,
        )

    def commit_doc(self):
        number = self.randint(1, 200)
        details = {
            "author": self.person(),
            "committer": self.person(),
            "message": self.choice(TEXTS),
        }
        return {
            "sha": f"c{number}",
            "node_id": self.choice(TEXTS),
            "repo": self.choice(REPOS),
            "commit": self.maybe(details, 0.97),
            "author": self.account(),
            "committer": self.account(),
            "parents": self.several(
                lambda: {"sha": self.maybe(f"c{number + self.randint(-4, 1)}", 0.95)}, 5
            ),
            "fetched_at": self.choice(BOUNDARIES)
            + timedelta(days=self.choice([0, 0, 3, 4])),
        }

    def issue_doc(self):
        issue_id = self.choice([1, 2, self.randint(1, 80), self.randint(1, 300)])
        return {
            "id": issue_id,
            "number": self.randint(1, 9),
            "title": self.choice(TEXTS),
            "labels": self.several(lambda: {"name": self.choice(LABELS)}, 3),
            "state": self.choice(["open", "open", "closed", "closed", "Closed"]),
            "comments": self.choice([0, 1, None]),
            "created_at": min(self.moment(), self.moment()),
            "updated_at": self.moment(),
            "closed_at": self.maybe(self.moment()),
            "repo": self.choice([*REPOS, f"rare/{self.randint(1, 40)}"]),
            "fetched_at": self.choice(BOUNDARIES)
            + timedelta(hours=self.choice([0, 23, 24])),
        }

    def repo_doc(self):
        return {
            "id": self.randint(1, 12),
            "name": "name",
            "full_name": self.choice([*REPOS, "only/described"]),
            "private": self.choice([True, False, None]),
            "owner": self.maybe({"login": self.choice(LOGINS)}),
            "stargazers_count": self.maybe(self.randint(0, 9)),
            "fetched_at": self.choice(BOUNDARIES),
        }

    def time_text(self):
        valid = self.choice(BOUNDARIES[-5:]) + timedelta(hours=self.choice([0, 0, -9]))
        return self.choice(
            [valid.isoformat() + self.choice(["Z", "+09:00", ".5Z"])] * 60
            + INVALID_TIMESTAMPS
            + [None] * 3
        )

    def sparse(self, fields):
        """Shuffle the fields and randomly drop a few."""
        return {
            key: fields[key]
            for key in self.sample(list(fields), len(fields))
            if self.random() < 0.93
        }

    def raw_account(self):
        account_id = self.randint(1, 25)
        fields = {
            **(self.account() or {}),
            "id": self.choice([account_id, str(account_id), None]),
        }
        fields["site_admin"] = self.choice(
            [True, False, False, "false", None, "unknown", 1]
        )
        return self.choice(
            [self.sparse(fields)] * 12 + [None, {}, "ghost", [1], '{"id": 99}']
        )

    def raw_commit(self):
        people = {
            role: self.choice([{"date": self.time_text()}] * 9 + [None, "x"])
            for role in ("author", "committer")
        }
        parent_choices = [
            {"sha": f"c{self.randint(1, 4)}"},
            {"sha": f"c{self.randint(1, 4)}"},
            {},
            3,
        ]
        return self.sparse(
            {
                "sha": self.choice([f"c{self.randint(1, 90)}"] * 9 + [None, 12]),
                "node_id": self.choice(TEXTS),
                "commit": self.sparse(
                    {
                        **people,
                        "message": self.choice(TEXTS),
                        "a.b": 1,
                        "a": {"b": 2, "c": {}},
                    }
                ),
                "author": self.raw_account(),
                "committer": self.raw_account(),
                "parents": self.choice(
                    [self.several(lambda: self.choice(parent_choices), 3)] * 5
                    + ["none"]
                ),
                "repo": self.maybe(self.choice(REPOS)),
                self.choice(
                    ["SHA", "path", "with space", "error", "values"]
                ): self.choice([1, 2.5, "x", None]),
            }
        )

    def raw_issue(self):
        issue_id = self.randint(1, 40)
        counts = [1, 2, "3", "+4", -5, None] * 9 + ["#1", "", " 1", 1.5, 2**63, True]
        labels = [{"name": self.choice(LABELS)}, {"name": 5}, {"color": "red"}, "bug"]
        return self.sparse(
            {
                "id": self.choice([issue_id] * 6 + [str(issue_id), None]),
                "number": self.choice(counts),
                "comments": self.choice(counts),
                "title": self.choice(TEXTS),
                "labels": self.choice(
                    [self.several(lambda: self.choice(labels), 3)] * 25
                    + ["bug", "[]", {}, ""]
                ),
                "state": self.choice(["open", "closed", "closed", "Closed", None]),
                "locked": self.choice(
                    [True, False, "true", None] * 6 + ["maybe", "True", 0]
                ),
                **{
                    name: self.time_text()
                    for name in ("created_at", "updated_at", "closed_at")
                },
                "repo": self.choice(REPOS),
                "milestone": {"state": "closed", "updated_at": None},
            }
        )

    def raw_repository(self):
        owner = self.choice([{"login": "acme", "name": "nested"}, None, "acme"])
        metadata = {
            "full_name": self.choice(REPOS),
            "description": self.choice(TEXTS),
            "owner": owner,
        }
        return self.sparse(
            {
                "id": self.randint(1, 9),
                "private": self.choice([True, False, None]),
                **metadata,
            }
        )

    def encode(self, value, **json_options):
        return json.dumps(value, ensure_ascii=self.random() < 0.5, **json_options)

    def lines(self, factory, paths, count, extra=()):
        rows = [
            (self.choice(paths), self.choice(["", "", " "]) + self.encode(factory()))
            for _ in range(count)
        ]
        rows += (
            rows[::11]
            + [
                (self.choice(paths), text)
                for text in [*NON_OBJECT_LINES, *NON_OBJECT_LINES, None]
            ]
            + list(extra)
        )
        self.shuffle(rows)
        records = [
            {"line_id": line_id, "path": path, "data": data}
            for line_id, (path, data) in enumerate(rows)
        ]
        return self.sample(records, len(records))

    def responses(self, url, body, next_url=None):
        failures = [
            (url, self.choice([403, 500]), self.choice(["<html>", None]), None)
        ] * self.choice([0, 0, 1, 2])
        later_responses = [
            (url, 200, "[]", None),
            (url, 502, None, None),
        ] * self.choice([0, 0, 1])
        return [*failures, (url, 200, body, next_url), *later_responses]

    def chain(self, start_url, factory, length, termination):
        urls = [
            start_url,
            *(
                f"{start_url}&page={page_number}"
                for page_number in range(2, length + 2)
            ),
        ]
        last_link = {"complete": None, "loop": self.choice(urls[:length])}.get(
            termination, urls[length]
        )
        rows = []
        for url, next_url in zip(
            urls[:length], [*urls[1:length], last_link], strict=True
        ):
            page = [
                self.choice([factory()] * 20 + [{}]) for _ in range(self.randint(0, 3))
            ]
            rows += self.responses(
                url, self.encode(page, indent=self.choice([None, 1])), next_url
            )
        if termination == "bad_body":
            invalid_bodies = [
                '[{"a": 1}',
                '{"message": "x"}',
                "[{}, 1]",
                "[null]",
                '["{}"]',
                "[[]]",
                "[] x",
                "",
                None,
            ]
            rows += self.responses(
                last_link, self.choice(invalid_bodies), self.maybe(start_url, 0.5)
            )
        return rows + [(urls[length], 404, None, None)] * self.randint(0, 1)

    def api_pages(self, repos):
        rows = []
        for index, repo in enumerate(repos):
            for feed, factory in (
                ("commits", self.raw_commit),
                ("issues", self.raw_issue),
            ):
                termination = self.choice(
                    ["complete", "complete", "loop", "missing", "bad_body", "bad_body"]
                )
                length = self.choice([1, 2, 7, 8, 9])
                if index == 0:
                    length, termination = 70, "complete"
                rows += self.chain(
                    f"{API}/{repo}{FIRST_PAGE_PATHS[feed]}",
                    factory,
                    length,
                    termination,
                )
            body = self.encode(self.raw_repository(), indent=1).replace("\n", "\r\n")
            rows += self.responses(
                f"{API}/{repo}",
                self.choice([body] * 6 + ["[]", body[:-2], None]),
                "ignored",
            )
        # Link one repository's first pages into another repository's pagination chains.
        for path in FIRST_PAGE_PATHS.values():
            rows += self.responses(
                f"{API}/org/renamed{path}", "[]", f"{API}/{repos[0]}{path}&page=60"
            )
        fields = ("url", "status", "body", "next_url")
        records = [
            {"response_id": number, **dict(zip(fields, row, strict=True))}
            for number, row in enumerate(rows)
        ]
        return self.sample(records, len(records))


def build_edge_case_archive(directory: Path, seed: int = 1) -> str:
    gen = _RecordGenerator(seed)
    repos = [f"org/repo{number}" for number in range(24)] + ["not-a-slug"]
    repo_list = [
        *repos[:-2],
        repos[-1],
        f" {repos[1]}\r",
        f"\t{repos[2]}\u00a0",
        "org/renamed",
        "org/deleted",
    ]
    repo_list += ["", "a/b/c", "a /b", "/b"]
    incomplete = [
        ("2024/06/10/data.json", None),
        ("2024/06/11/data.json", '{"sha": "c1", "commit": {"parents": []}}'),
    ]
    changed = [
        "data/raw/commits/" + path
        for path in (*PATHS[::2], "2024/06/10/data.json", "2019/01/01/data.json")
    ]
    changed += [
        PATHS[1],
        PATHS[1],
        PATHS[3].upper(),
        f" {PATHS[3]}",
        "2024/06/data/raw/commits/11/data.json",
    ]
    return write_archive(
        directory,
        commit_docs=gen.deliveries(
            [gen.commit_doc() for _ in range(900)], "fetched_at", "repo", "sha"
        ),
        issue_docs=gen.deliveries(
            [gen.issue_doc() for _ in range(900)], "fetched_at", "id", "updated_at"
        ),
        repo_docs=gen.deliveries(
            [gen.repo_doc() for _ in range(50)], "fetched_at", "id"
        ),
        commit_lines=gen.lines(gen.raw_commit, PATHS, 300, incomplete),
        issue_lines=gen.lines(gen.raw_issue, PATHS, 400),
        repo_lines=gen.lines(
            gen.raw_repository,
            ["data.json", "data.json", "old/data.json", "data.json.bak"],
            20,
        ),
        repo_list=[
            {"line_id": line_id, "line": line} for line_id, line in enumerate(repo_list)
        ],
        api_pages=gen.api_pages(repos),
        changed_files=[{"path": path} for path in changed],
    )
