"""Test URL filters against brute-force matching of every rule on every URL. All URLs are synthetic."""

import random
import re
from collections import Counter

import pytest

from presstrace.llm.queries import URL_RULES
from presstrace.llm.urls import index_rules, apply_url_rules
from presstrace.session import temporary_settings
from tests.conftest import LARGE_TABLE_CONF
from tests.llm.corpus import (
    INTERNAL_COLUMN_NAMES,
    collect_row_counts,
    with_conflicting_columns,
)

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_edge_case_urls_are_parsed_and_match_longest_rule(frame):
    long_path = "/es/" + "a/" * 50_000
    cases = [
        (
            1,
            "https://WWW.Example.ORG/es/É?q=/de/",
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        (1, "https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        *[
            (
                2,
                "http://example.org/en/17#top",
                "example.org",
                "/en/17",
                "example.org/en/1",
                "block",
            )
        ]
        * 2,
        (3, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (4, "http://example.org", "example.org", "", None, "allow"),
        (5, "http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            6,
            "http://example.net/example.org/es/",
            "example.net",
            "/example.org/es/",
            None,
            "allow",
        ),
        (7, "a://example.net?to=b://example.com/de/", "example.net", "", None, "allow"),
        (8, "://É\n.com/de/\n", "É\n.com", "/de/\n", "com/de/", "block"),
        (9, "example.com/de/", "", "", None, "allow"),
        (10, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        (
            None,
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
    ]
    rules_df = frame(
        [*URL_RULES, *URL_RULES, (None, "/", "block"), ("net", "/", None)], RULES
    )
    verdicts_df = apply_url_rules(
        with_conflicting_columns(frame([case[:2] for case in cases], PAGES)),
        with_conflicting_columns(rules_df),
    )
    assert collect_row_counts(verdicts_df) == Counter(
        (*case[:2], *INTERNAL_COLUMN_NAMES, *case[2:]) for case in cases
    )


def matches_rule(rule_host: str, rule_path: str, host: str, path: str) -> bool:
    def wildcard_to_regex(pattern: str) -> str:
        return ".*".join(map(re.escape, pattern.split("*")))

    path_regex = (
        wildcard_to_regex(rule_path[:-1])
        if rule_path.endswith("$")
        else wildcard_to_regex(rule_path) + ".*"
    )
    return bool(
        re.fullmatch(rf"(.*\.)?{wildcard_to_regex(rule_host)}", host)
        and re.fullmatch(path_regex, path)
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["broadcast", "salted"]
)
def test_indexed_rule_lookup_matches_brute_force(spark, frame, settings):
    rng = random.Random(5)

    def make_random_string(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["a", "b", "ab", ".", "."]
    path_parts = ["a", "b", "/", "/", "-", "(", "1"]
    urls = [
        (
            make_random_string(host_parts, 4),
            rng.choice(["", "/" + make_random_string(path_parts, 5)]),
        )
        for _ in range(600)
    ]
    patterns = [
        (
            make_random_string([*host_parts, "*"], 3),
            rng.choice(["", "/" + make_random_string([*path_parts, "*"], 3)])
            + rng.choice(["", "", "$"]),
        )
        for _ in range(150)
    ]
    rules = [(*pattern, rng.choice(["allow", "block"])) for pattern in patterns]
    expected = []
    for page_id, url in enumerate(urls):
        matches = [
            (len(h + p), verdict == "block", h + p, verdict)
            for h, p, verdict in rules
            if matches_rule(h, p, *url)
        ]
        expected.append((page_id, *max(matches, default=(None, "undecided"))[-2:]))
    pages_df = frame(
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(urls)
        ],
        PAGES,
    )
    with temporary_settings(spark, settings):
        verdicts_df = apply_url_rules(
            pages_df, frame(rules, RULES), default="undecided"
        )
        assert collect_row_counts(
            verdicts_df.select("page_id", "rule", "verdict")
        ) == Counter(expected)
    assert len({rule for _, rule, _ in expected}) > 20


def test_rule_is_indexed_by_rarest_complete_token(frame):
    tokens_df = frame(
        [(1, "org"), (2, "org"), (3, "org"), (1, "shop"), (2, "shop"), (1, "en")],
        "key int, token string",
    )
    rules_df = frame(
        [
            ("shop.org", "/en/1", "block"),
            ("shop.org", "/ad*", "block"),
            ("*", None, "allow"),
        ],
        RULES,
    )
    indexed_df = index_rules(rules_df, tokens_df).select("rule", "token")
    assert dict(indexed_df.collect()) == {
        "shop.org/en/1": "en",
        "shop.org/ad*": "shop",
        "*": "",
    }


def test_handles_empty_pages_or_rules(frame):
    assert apply_url_rules(frame([], PAGES), frame(list(URL_RULES), RULES)).isEmpty()
    verdicts_df = apply_url_rules(
        frame([(1, "http://example.org/")], PAGES), frame([], RULES), default="block"
    )
    assert list(collect_row_counts(verdicts_df.select("rule", "verdict"))) == [
        (None, "block")
    ]
