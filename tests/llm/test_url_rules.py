"""Tests for curated and mined URL rules. All URLs are fictitious."""

import random
from itertools import combinations

import pytest

from cohortlens.llm import jobs, url_rules
from cohortlens.operators import skew
from tests.llm.support import (
    Corpus,
    assert_columns_preserved,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, assert_results_equal
from tests.support.plans import assert_distributed, get_formatted_plan


def make_labelled_urls(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def combination(spark):
    """Return rules mined from labels where only hosts containing both "free" and "prize" are blocked."""
    host_labels = {"free-prize": True, "free-books": False, "nobel-prize": False}
    rows = [
        (f"http://{host}.test/{n}", blocked)
        for host, blocked in host_labels.items()
        for n in range(10)
    ]
    return url_rules.mine_rules(
        make_labelled_urls(
            spark, [*rows, (None, True), ("http://free-prize.test/", None)]
        )
    )


@pytest.mark.parametrize("width", [10, 1])
def test_mined_rules_match_brute_force_search(spark, width):
    rng = random.Random(0)
    words = ["a", "b", "c", "d", "e", "f"]
    hosts = [{word for word in words if rng.random() < 0.45} for _ in range(400)]
    labels = [
        ({"a", "b"} <= host or {"c", "d", "e"} <= host) != (rng.random() < 0.03)
        for host in hosts
    ]
    confident_itemsets = {}
    for itemset in (
        set(items) for size in range(1, 7) for items in combinations(words, size)
    ):
        matched_labels = [
            label for host, label in zip(hosts, labels) if itemset <= host
        ]
        if sum(matched_labels) >= 0.1 * sum(labels) and sum(
            matched_labels
        ) >= 0.9 * len(matched_labels):
            confident_itemsets[frozenset(itemset)] = sum(matched_labels), sum(
                matched_labels
            ) / len(matched_labels)
    minimal_itemsets = [
        itemset
        for itemset in confident_itemsets
        if not any(other < itemset for other in confident_itemsets)
    ]
    labelled_df = make_labelled_urls(
        spark,
        [(f"http://{'.'.join(host)}/", label) for host, label in zip(hosts, labels)],
    )
    assert len(minimal_itemsets) >= 2
    assert_rows_equal(
        url_rules.mine_rules(
            labelled_df, min_support=0.1, min_confidence=0.9, width=width
        ).drop("anchor"),
        sorted(
            ([f"host:{word}" for word in sorted(itemset)], *confident_itemsets[itemset])
            for itemset in minimal_itemsets
        ),
    )


def test_small_spam_hosts_stay_blocked_under_host_skew(spark, tmp_path):
    page_counts = {
        "casino-win.test": 1000,
        "cheap-pills.test": 3,
        "free-bets.test": 12,
        "library.test": 1985,
    }
    urls = [
        f"http://{host}/{n}"
        for host, count in page_counts.items()
        for n in range(count)
    ]
    source = Corpus.written(
        tmp_path,
        pages=spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
    )
    blocked_counts_df = (
        jobs.url_verdicts(spark, source.folder)
        .filter("verdict = 'block'")
        .groupBy("host")
        .count()
    )
    assert dict(blocked_counts_df.collect()) == {
        host: count for host, count in page_counts.items() if host != "library.test"
    }


def test_frequent_url_with_many_tokens_does_not_cause_itemset_explosion(spark):
    long_url = "http://bad.test/" + make_random_text(0, 200).replace(" ", "/")
    rules_df = url_rules.mine_rules(
        make_labelled_urls(spark, [(long_url, True), ("http://good.test/", False)] * 20)
    )
    predictive_tokens = {
        "host:bad",
        *(f"path:{word}" for word in make_random_text(0, 200).split()),
    }
    assert sorted(row["items"] for row in rules_df.collect()) == [
        [token] for token in sorted(predictive_tokens)
    ]


def test_finds_rule_among_least_predictive_tokens_of_long_url(spark):
    path = make_random_text(0, 40).replace(" ", "/")
    rows = [(f"http://free-prize.test/{path}", True)] * 10
    for host in ("free-books", "nobel-prize"):
        rows += [(f"http://{host}.test/{path}", False)] * 2 + [
            (f"http://{host}.test/", False)
        ] * 20
    rules_df = url_rules.mine_rules(make_labelled_urls(spark, rows))
    assert_rows_equal(rules_df, [(["host:free", "host:prize"], 10, 1.0, "host:free")])


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, -1])
def test_uses_longest_curated_match_and_falls_back_to_mined_rules(
    spark, combination, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    cases = [
        (
            "http://A.Example.NET/en/x?y=/z#w",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://Éx.planet?to=http://x.net/", "Éx.planet", "", None, "allow"),
        ("http://prize.free.org/fr/1", "prize.free.org", "/fr/1", "org/fr/", "allow"),
        ("http://prize.free.org/de/1", "prize.free.org", "/de/1", None, "block"),
        ("http://free.org/prize", "free.org", "/prize", None, "allow"),
        ("x://" + "a." * 20_000 + "net/", "a." * 20_000 + "net", "/", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [(n, case[0]) for n, case in enumerate(cases)], "page_id long, url string"
    )
    classified_df = url_rules.classify_urls(
        pages_df, url_rules.build_curated_rules(spark, jobs.URL_VERDICTS), combination
    )
    assert_rows_equal(
        classified_df.drop("mined_rule"), [(n, *case) for n, case in enumerate(cases)]
    )
    assert (
        classified_df.filter("page_id = 7").first().mined_rule
        == "host:free & host:prize"
    )


def test_urls_exceeding_broadcast_byte_limit_are_not_broadcast(
    spark, combination, monkeypatch, settings
):
    monkeypatch.setattr(url_rules, "BROADCAST_BYTES", 10_000)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages_df = spark.range(3).selectExpr(
        "concat('http://a.net/', id, repeat('x', 5000)) AS url"
    )
    classified_df = url_rules.classify_urls(
        pages_df, url_rules.build_curated_rules(spark, jobs.URL_VERDICTS), combination
    )
    assert "Broadcast" not in get_formatted_plan(classified_df)
    assert [row.verdict for row in classified_df.collect()] == ["block"] * 3


def test_job_matches_reference_sql_and_blocks_spam_hosts_without_python_udfs(
    spark, corpus, stored_plans
):
    verdicts_df = jobs.url_verdicts(spark, corpus.folder)
    curated_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_results_equal(curated_df, corpus.stated("curated_url_verdicts"))
    assert all(
        "-" in row.host
        for row in verdicts_df.filter("rule IS NULL AND verdict = 'block'").collect()
    )
    plans = [*stored_plans, get_formatted_plan(verdicts_df)]
    assert_distributed(plans)
    assert not any("Python" in plan or "Arrow" in plan for plan in plans)


def test_handles_edge_case_rows(spark, combination):
    pages_df = spark.createDataFrame(
        [(None, "http://a.b/c")] * 2, "page_id long, url string"
    )
    conflicting_rules_df = spark.createDataFrame(
        [("a.b/", "allow"), ("a.b/", "block"), (None, "allow")],
        "rule string, verdict string",
    )
    classified_df = url_rules.classify_urls(
        with_conflicting_columns(pages_df), conflicting_rules_df, combination
    )
    assert [row.verdict for row in classified_df.collect()] == ["block"] * 2
    assert_columns_preserved(classified_df, "host", "verdict")

    empty_rules_df = url_rules.mine_rules(
        url_rules.assign_weak_labels(pages_df.limit(0))
    )
    assert (
        url_rules.classify_urls(
            pages_df.limit(0), conflicting_rules_df, empty_rules_df
        ).collect()
        == []
    )
    assert (
        url_rules.classify_urls(
            pages_df, url_rules.build_curated_rules(spark, {}), empty_rules_df
        )
        .first()
        .verdict
        == "allow"
    )
