import random

import numpy as np
import pytest

from tests.llm.texts import uses_python_udf, with_conflicting_columns
from trendlens.llm.queries import URL_RULES
from trendlens.llm.url_filter import UrlFilter, extract_host_links
from trendlens.llm.url_rules import ALLOW, BLOCK, Rule, apply_rules

PAGES_SCHEMA = "page_id long, url string, html string"


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de/://org/fr/": (
            "example.com",
            "/de/://org/fr/",
            "example.com/de/",
            "block",
        ),
        "http://org/fr/\n": ("org", "/fr/\n", "org/fr/", "allow"),
        "http://bare.net?/": ("bare.net", "", None, "allow"),
        "http://Éthernet/": ("Éthernet", "/", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[-1:], PAGES_SCHEMA), "host", "verdict", "fit"
    )
    verdicts_df = UrlFilter(URL_RULES).judge(pages_df)
    assert [row[1:5] for row in verdicts_df.orderBy("page_id").collect()] == [
        *cases.values(),
        cases[None],
    ]
    assert not uses_python_udf(verdicts_df)


def test_distrust_propagates_along_backlinks_and_trust_outweighs_it(spark):
    rows = [
        (0, "http://spam.net/", make_html_links("victim.test")),
        (1, "http://farm.test/", make_html_links("spam.net")),
        (2, "http://feeder.test/", make_html_links("farm.test")),
        (3, "http://good.org/fr/", make_html_links("reporter.test")),
        (4, "http://reporter.test/", make_html_links("spam.net")),
        (5, "http://victim.test/", ""),
    ]
    verdicts_df = UrlFilter(URL_RULES).judge(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert [row.verdict for row in sorted(verdicts_df.collect())] == ["block"] * 3 + [
        "allow"
    ] * 3


def test_uncrawled_blocked_host_propagates_distrust(spark):
    rows = [
        (0, "http://farm.test/", make_html_links("uncrawled.net")),
        (1, "http://blog.test/", make_html_links("uncrawled.test")),
    ]
    verdicts_df = UrlFilter(URL_RULES).judge(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert [(row.verdict, row.distrust) for row in sorted(verdicts_df.collect())] == [
        ("block", 0.85),
        ("allow", 0.0),
    ]


def test_host_scores_match_linear_system_solution(spark):
    adjacency = np.random.default_rng(0).random((30, 30)) < 0.08
    adjacency[::2, 7] = True
    links = [(str(source), str(target)) for source, target in zip(*adjacency.nonzero())]
    seeds = [
        ("0", "allow"),
        ("1", "allow"),
        ("1", "allow"),
        ("7", "block"),
        (None, "block"),
        ("2", None),
        ("3", "?"),
    ]
    scores_df = UrlFilter(damping=0.4, tolerance=1e-4, part_links=4).host_scores(
        spark.createDataFrame(links, "source string, target string"),
        spark.createDataFrame(seeds, "host string, verdict string"),
    )
    scores = np.zeros((30, 2))
    for host, *values in scores_df.collect():
        scores[int(host)] = values
    for actual, matrix, seed_hosts in zip(
        scores.T, (adjacency, adjacency.T), ([0, 1], [7])
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(30) - 0.4 * transition_matrix.T, np.isin(range(30), seed_hosts)
        )
        assert actual == pytest.approx(expected, abs=2e-4)


def test_extracts_links_from_malformed_html(spark):
    html = (
        """<A class=x HREF = '//B.test?x'><a href=http://c.test>, <a href="/local"><a data-href="//d.test">
        <link href="//e.test"><a href="mailto:x@f.test"><a\nhref="http://a.test/self">"""
        + "<a " * 50_000
    )
    pages_df = spark.createDataFrame(
        [(0, "http://a.test", html), (1, None, html)] * 2, PAGES_SCHEMA
    )
    assert sorted(extract_host_links(pages_df).collect()) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]


def test_empty_input(spark):
    assert UrlFilter().judge(spark.createDataFrame([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("n_rules", [40, 400])
def test_apply_rules_matches_brute_force_for_small_and_large_rule_sets(spark, n_rules):
    rng = random.Random(n_rules)

    def generate_host_path(max_size: int) -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_size))
        return ".".join(labels), "".join(
            rng.choices("/x😀", k=rng.randint(0, max_size))
        )

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return min(
            matches,
            key=lambda match: (-len(match[0]), match[1] != BLOCK, match[0]),
            default=(None, None),
        )

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), *generate_host_path(3)) for _ in range(n_rules)
    ]
    host_paths = [generate_host_path(5) for _ in range(600)] + [
        ("a." * 20_000 + "b", "/" * 20_000)
    ]
    verdicts_df = apply_rules(
        spark.createDataFrame(host_paths, "host string, path string"), rules
    )
    assert sorted(verdicts_df.collect(), key=lambda row: row[:2]) == [
        (*pair, *find_longest_match(*pair)) for pair in sorted(host_paths)
    ]


def test_rules_df_with_edge_cases_classifies_pages_and_seeds_propagation(spark):
    rule_rows = [(BLOCK, "spam.test", None)] * 2 + [
        (ALLOW, "spam.test", ""),
        (BLOCK, None, "/"),
        ("?", "blog.test", ""),
    ]
    rules_df = with_conflicting_columns(
        spark.createDataFrame(rule_rows, "verdict string, host string, path string"),
        "domain",
        "fit",
    )
    rows = [
        (0, "http://farm.test/", make_html_links("a.spam.test")),
        (1, "http://spam.test", ""),
        (2, "http://blog.test", ""),
    ]
    verdicts_df = UrlFilter(rules_df).judge(spark.createDataFrame(rows, PAGES_SCHEMA))
    assert [row[3:5] for row in sorted(verdicts_df.collect())] == [
        (None, BLOCK),
        ("spam.test", BLOCK),
        (None, ALLOW),
    ]
    assert not uses_python_udf(verdicts_df)
