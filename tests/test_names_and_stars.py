"""Name histories, related repositories and response times against plain loops."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from hubtide.plans import names, reports, stars

START = dt.datetime(2024, 1, 1)
EVENT = "id string, type string, actor struct<id:long,login:string>, repo struct<id:long,name:string>, payload string, created_at timestamp"


def _hours(n):
    return None if n is None else START + dt.timedelta(hours=int(n))


def test_names_at_any_time_with_a_busy_repository(spark):
    rng = np.random.default_rng(4)
    shown = [(1, f"o/{int(h) // 70 % 3}", h) for h in rng.integers(20, 700, 900)] + [(2, "p/a b/c", 50), (2, "p/A", 50), (3, "ownerless", 5), (4, None, 5), (None, "x/y", 5)]
    events = spark.createDataFrame([("e", "PushEvent", (1, "u"), (r, n), "{}", _hours(h)) for r, n, h in shown], EVENT)
    rows = [(str(k), _hours(h), r, "x") for k, (r, h) in enumerate([(1, h) for h in range(0, 720, 7)] * 2 + [(2, 1), (2, 99), (3, 9), (4, 9), (None, 9), (1, None)])]
    got = names.activity_full_names(spark.createDataFrame(rows, "id string, created_at timestamp, repo_id long, repo_name string"), events).collect()
    at = defaultdict(dict)
    for repo, name, hour in shown:
        if repo and name and "/" in name:
            at[repo][_hours(hour)] = min(name, at[repo].get(_hours(hour), name))
    assert len(got) == len(rows)
    for r in got:
        known = at.get(r.repo_id, {}) if r.created_at else {}
        before = [t for t in known if t <= r.created_at]
        name = known[max(before) if before else min(known)] if known else None
        assert (r.full_name, r.owner) == (name, name and name.split("/")[0])


@pytest.mark.parametrize("many_stars", [1000, 12, 3])
def test_related_repos_with_actors_who_star_nearly_everything(spark, many_stars):
    rng = np.random.default_rng(5)
    given = {(int(a), int(r)) for a, r in zip(rng.zipf(1.6, 400) % 60, rng.integers(0, 70, 400))} | {(a, r) for a in (900, 901) for r in range(a % 7, 70)}
    rows = [("e", "WatchEvent", (a, "u"), (r, "o/r"), "{}", START) for a, r in sorted(given)] * 2
    rows += [("e", "WatchEvent", None, (1, "o/r"), "{}", START), ("e", "WatchEvent", (1, "u"), None, "{}", START), ("e", "PushEvent", (5, "u"), (999, "o/r"), "{}", START)]
    got = defaultdict(list)
    for r in stars.related_repos(spark.createDataFrame(rows, EVENT), many_stars=many_stars).collect():
        got[r.repo_id].append((r.rank, r.related_repo_id, r.shared_stars, r.similarity))
    fans = defaultdict(set)
    for actor, repo in given:
        fans[repo].add(actor)
    for repo in fans:
        ranked = sorted((-Fraction(len(fans[repo] & fans[o]), len(fans[repo] | fans[o])), -len(fans[repo] & fans[o]), o) for o in fans if o != repo and fans[repo] & fans[o])
        assert sorted(got[repo]) == [(k, o, -n, float(-s)) for k, (s, n, o) in enumerate(ranked[:10], 1)]


@pytest.mark.parametrize(("repos", "days", "many_stars"), [(2, 3, 200), (2, 3, 6), (3, 5, 9), (1, 0, 200), (2, 0, 4)])
def test_lockstep_stars_against_all_pairs(spark, repos, days, many_stars):
    rng = np.random.default_rng(days)
    first = {}
    for actor, repo, hour in zip(rng.integers(0, 60, 260), rng.zipf(1.5, 260) % 30, rng.integers(0, 24 * 40, 260)):
        first[int(actor), int(repo)] = int(hour) // 24 * 24 if days < 4 else int(hour)
    first |= {(a, r): 100 + r for a in (70, 71, 72) for r in (1, 40, 41)}  # bought together
    rows = [("e", "WatchEvent", (a, "u"), (r, "o/r"), "{}", _hours(h + again)) for (a, r), h in first.items() for again in (0, 30)]
    rows += [("e", "WatchEvent", None, (1, "o/r"), "{}", START), ("e", "WatchEvent", (1, "u"), (55, "o/r"), "{}", None), ("e", "PushEvent", (5, "u"), (999, "o/r"), "{}", START)]
    pairs, want = defaultdict(set), defaultdict(set)
    for (a, r), h in first.items():
        for b in range(80):
            if b != a and (b, r) in first and abs(first[b, r] - h) <= 24 * days:
                pairs[a, b].add(r)
    for (a, _), shared in pairs.items():
        for r in shared if len(shared) >= repos else ():
            want[r].add(a)
    got = {r.repo_id: tuple(r)[1:] for r in stars.lockstep_stars(spark.createDataFrame(rows, EVENT), repos, days, many_stars).collect()}
    fans = Counter(r for _, r in first)
    assert got == {r: (n, len(want[r]), len(want[r]) / n) for r, n in fans.items()}
    assert sum(map(len, want.values())) >= 6


def test_first_response_on_a_busy_item(spark):
    def event(kind, number, actor, hour, action="created"):
        inner = {"PullRequestEvent": '"number":%d', "PullRequestReviewEvent": '"pull_request":{"number":%d}'}.get(kind, '"issue":{"number":%d}')
        return ("e", kind, actor and (actor, "u"), (7, "o/r"), '{"action":"%s",%s}' % (action, inner % number), _hours(hour))
    rows = [event("IssuesEvent", 1, 10, 5, "opened"), event("IssuesEvent", 1, 11, 4, "closed"), event("IssueCommentEvent", 1, 12, 4)]
    rows += [event("IssueCommentEvent", 1, 10, 5 + k % 50) for k in range(3000)] + [event("IssueCommentEvent", 1, a, 30) for a in (14, 13)]
    rows += [event("PullRequestEvent", 2, 10, 5, "opened"), event("PullRequestReviewEvent", 2, 20, 5), event("PullRequestReviewEvent", 2, None, 5)]
    rows += [event("PullRequestEvent", 3, 9, 8, "opened"), event("PullRequestEvent", 3, 8, 8, "opened"), event("IssueCommentEvent", 4, 12, 9)]
    got = {r.number: tuple(r)[2:] for r in reports.first_response_time(spark.createDataFrame(rows, EVENT)).collect()}
    assert got == {1: ("issue", _hours(5), 10, _hours(30), 13, 25 * 3600), 2: ("pull_request", _hours(5), 10, _hours(5), 20, 0),
                   3: ("pull_request", _hours(8), 8, None, None, None)}


def test_close_times_count_rows_without_id_and_ignore_bad_copies(spark):
    def event(id_, action, hour, repo=7):
        return (id_, "IssuesEvent", (1, "u"), repo and (repo, "o/r"), '{"action":"%s","issue":{"number":1}}' % action, _hours(hour), "data/2024-01-01/2024-01-01-0.json.gz")
    rows = [event(None, "opened", 1), event("b", "closed", 9), event("b", "closed", None), event("b", "closed", 3, None), event(None, "closed", 12)]
    got = reports.issue_time_to_close(spark.createDataFrame(rows, EVENT + ", lake_file string")).collect()
    assert [(r.opened_at, r.closed_at) for r in got] == [(_hours(1), _hours(9))]
