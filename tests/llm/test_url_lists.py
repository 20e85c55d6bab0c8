"""Test the temporal URL list join against a sequential replay. All URLs and entries are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import array_join, lit

from repostnet.llm import addresses
from repostnet.llm.url_lists import (
    ACTIONS,
    drop_blocked,
    evaluate_captures,
    validity_intervals,
)
from tests.support import make_df, in_order, collect_sorted_rows

CAPTURE_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP"
ENTRY_SCHEMA = "list_name STRING, pattern STRING, action STRING, effective_at TIMESTAMP"


def day(offset):
    return (
        None
        if offset is None
        else datetime(1969, 12, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def replay_entries(entries, host, path, fetched_at):
    """Return (keep, active entry count) for a URL as of ``fetched_at``.

    Each entry is a (list name, host, path, action, effective time) tuple.
    """
    latest_actions = {}
    for list_name, domain, prefix, action, effective_at in sorted(
        entries, key=lambda e: (e[4], ACTIONS.index(e[3]))
    ):
        if (
            effective_at <= fetched_at
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{prefix}/")
        ):
            latest_actions[list_name, domain, prefix] = action
    active_entries = [
        (prefix.count("/"), domain.count("."), action == "block")
        for (_, domain, prefix), action in latest_actions.items()
        if action != "remove"
    ]
    return not (active_entries and max(active_entries)[2]), len(active_entries)


def test_evaluate_captures_matches_sequential_replay(spark, many_tasks):
    rng = random.Random(0)
    hosts = ["a.org", "b.a.org", "c.b.a.org", "ba.org"]
    paths = ["", "/x", "/x/y", "/xy"]
    day_offsets = [
        rng.choice([0, 30, 31, 900]) + rng.random() * 10 ** rng.randint(-8, 1)
        for _ in range(90)
    ]

    def sample_host_and_path():
        return rng.choice(hosts), rng.choice(paths)

    entries = [
        (
            rng.choice("pq"),
            *sample_host_and_path(),
            rng.choice(ACTIONS),
            day(rng.choice(day_offsets)),
        )
        for _ in range(300)
    ]
    fetches = [
        (*sample_host_and_path(), day(rng.choice(day_offsets))) for _ in range(600)
    ]
    capture_rows = [
        (n, f"https://{host}{path}?n={n % 2}", fetched_at)
        for n, (host, path, fetched_at) in enumerate(fetches)
    ]
    entry_rows = [
        (list_name, host + path, action, effective_at)
        for list_name, host, path, action, effective_at in entries
    ]
    evaluated_df = evaluate_captures(
        make_df(spark, capture_rows, CAPTURE_SCHEMA),
        make_df(spark, entry_rows, ENTRY_SCHEMA),
    )
    assert [row[3:5] for row in collect_sorted_rows(evaluated_df)] == [
        replay_entries(entries, *fetch) for fetch in fetches
    ]
    assert "Python" not in evaluated_df._jdf.queryExecution().executedPlan().toString()


def test_converts_entries_to_validity_intervals(spark):
    entries = [
        ("l", "*.A.org", "block", None),
        ("l", "a.org/", "remove", day(1)),
        *[("l", "http://a.org", "BLOCK", day(40))] * 2,
        ("l", "a.org", "remove", day(40)),
        (None, "a.org/x", "allow", day(2)),
        *[
            ("l", None, "block", day(1)),
            ("l", "a.org", None, day(50)),
            ("l", "a.org", "?", day(50)),
        ],
    ]
    assert collect_sorted_rows(
        validity_intervals(make_df(spark, entries, ENTRY_SCHEMA))
    ) == [
        (None, "a.org/x", "allow", day(2), None),
        ("l", "a.org", "block", None, day(1)),
        ("l", "a.org", "block", day(40), None),
    ]


def test_parses_urls_into_host_domain_and_path(spark):
    cases = [
        (
            "HTTP://me:pw@WWW.Shop.co.uk.:8080/a//b/./../%63+d?q=/x#y",
            "www.shop.co.uk",
            "shop.co.uk",
            "a|c+d",
        ),
        (" example.org/100%/.. ", "example.org", "example.org", ""),
        ("http://good.org\\@bad.org", "good.org", "good.org", "@bad.org"),
        ("//10.0.0.1/x", "10.0.0.1", "10.0.0.1", "x"),
        ("http://[::1]:80", "[::1]", "[::1]", ""),
        (None, "", "", ""),
    ]
    host = addresses.host_of("url")
    path = array_join(addresses.path_segments("url"), "|")
    urls_df = make_df(spark, [case[:1] for case in cases], "url STRING")
    assert collect_sorted_rows(
        urls_df.select("url", host, addresses.domain_of(host), path)
    ) == in_order(cases)


def test_drop_blocked_leaves_allowed_rows_unchanged(spark):
    entries_df = make_df(spark, [("l", "a.org", "block", day(5))], ENTRY_SCHEMA)
    allowed_rows = [(None, None, None), *[(1, "a.org", day(4))] * 2, (2, "", day(9))]
    blocked_rows = [
        (1, "a.org", day(5)),
        (3, "a.org", None),
        (4, "x." * 3000 + "a.org" + "/x" * 3000, day(6)),
    ]
    conflicting_columns = dict.fromkeys(("address", "time", "pattern", "keep"), lit(0))
    captures_df = make_df(
        spark, allowed_rows + blocked_rows, CAPTURE_SCHEMA
    ).withColumns(conflicting_columns)
    assert collect_sorted_rows(drop_blocked(captures_df, entries_df)) == [
        (*row, 0, 0, 0, 0) for row in allowed_rows
    ]
    assert all(
        row[3]
        for row in collect_sorted_rows(
            evaluate_captures(captures_df, entries_df.limit(0))
        )
    )
    assert (
        collect_sorted_rows(evaluate_captures(captures_df.limit(0), entries_df)) == []
    )
