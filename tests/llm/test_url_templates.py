"""URL rules take precedence, and templates generalise from labelled URLs. All URLs are synthetic."""

import math
import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from kerbside.llm.queries import URL_RULES, url_verdicts
from kerbside.llm.url_templates import classify_urls
from tests.builders import table
from tests.llm.corpus import (
    count_row_occurrences,
    read_table_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, spam boolean"
SEGMENT_NAMES = [first + second for first in "ghijkl" for second in "mnop"]


def reference_purities(urls):
    """Compute the purity of each id from the (id, remaining segments, label) rows under a tree node."""
    terminal_rows = []
    branches = defaultdict(list)
    children = defaultdict(list)
    for key, segments, label in urls:
        (branches[segments[0]] if segments else terminal_rows).append(
            (key, segments[1:], label)
        )
    labels = {
        segment: [row[2] for row in rows if row[2] is not None]
        for segment, rows in branches.items()
    }
    for segment, rows in branches.items():
        branch_labels, sibling_labels = labels[segment], [
            label for name in labels if name != segment for label in labels[name]
        ]
        group_key = segment if len(rows) >= 5 else None
        if min(len(branch_labels), len(sibling_labels)) >= 5:
            branch_rate, sibling_rate, pooled_rate = (
                sum(sample) / len(sample)
                for sample in (
                    branch_labels,
                    sibling_labels,
                    branch_labels + sibling_labels,
                )
            )
            std_error = math.sqrt(
                pooled_rate
                * (1 - pooled_rate)
                * (1 / len(branch_labels) + 1 / len(sibling_labels))
            )
            group_key = (
                math.floor(branch_rate / 0.2 + 0.5)
                if abs(branch_rate - sibling_rate) > 2.58 * std_error
                else None
            )
        children[group_key] += rows
    known_labels = [label for _, _, label in terminal_rows if label is not None]
    purities = {
        key: (sum(known_labels) + 0.5) / (len(known_labels) + 2)
        for key, _, _ in terminal_rows
    }
    for rows in children.values():
        purities |= reference_purities(rows)
    return purities


def reference_page_purities(pages):
    urls_by_host = defaultdict(list)
    for key, host, path, label in pages:
        urls_by_host[host].append(
            (key, re.sub("[0-9]+", "{n}", path).split("/")[1:], label)
        )
    return {
        key: purity
        for urls in urls_by_host.values()
        for key, purity in reference_purities(urls).items()
    }


def test_parses_edge_case_urls_and_matches_rules(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2#/es/", "example.org", "/en/2", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("https://example.org?/es/", "example.org", "", None, "allow"),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("://Ä.com/de/\nx://org/", "Ä.com", "/de/\nx://org/", "com/de/", "block"),
        (
            "x://a.com/DE/" + "deep/" * 20_000,
            "a.com",
            "/DE/" + "deep/" * 20_000,
            None,
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, [(None, case[0]) for case in cases * 2])
    )
    pages = pages.withColumns(
        dict.fromkeys(["is_bad", "purity", "rest", "shape", "template"], lit(1))
    )
    classified_df = classify_urls(pages, URL_RULES)
    actual = count_row_occurrences(classified_df, "host", "path", "rule", "verdict")
    assert actual == {case[1:]: 2 if case[1] else 6 for case in cases}
    assert classify_urls(pages.limit(0), URL_RULES).count() == 0


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_templates_generalise_merge_and_block_spam(request, session):
    def make_urls(host, pattern, *labels):
        return [
            (f"https://{host}{pattern.format(name=name, n=n)}", labels[n % len(labels)])
            for n, name in enumerate(SEGMENT_NAMES)
        ]

    rows = [
        *make_urls("a.test", "/tag/{name}/page{n}", True, True, None),
        *make_urls("a.test", "/search/{name}/page{n}", True),
        *make_urls("a.test", "/story/{name}", False, None),
        *make_urls("a.test", "/about/{n}", None),
        *make_urls("b.test", "/tag/{name}", False, True),
        *make_urls("b.test", "/news/{name}", True, False),
        *make_urls("c.test", "/{name}/login", True),
        *make_urls("c.test", "/{name}/essay", False),
        ("https://d.test/123e4567-e89b-12d3-a456-426614174000", True),
    ]
    pages = table(
        request.getfixturevalue(session),
        PAGE_SCHEMA,
        [(n, *row) for n, row in enumerate(rows)],
    )
    assert count_row_occurrences(
        classify_urls(pages, is_bad=col("spam")),
        "host",
        "template",
        "purity",
        "verdict",
    ) == {
        ("a.test", "/{search and 1 alike}/*/page{n}", 40.5 / 42, "block"): 48,
        ("a.test", "/story/*", 0.5 / 14, "allow"): 24,
        ("a.test", "/about/{n}", 0.25, "allow"): 24,
        ("b.test", "/*/*", 24.5 / 50, "allow"): 48,
        ("c.test", "/*/login", 24.5 / 26, "block"): 24,
        ("c.test", "/*/essay", 0.5 / 26, "allow"): 24,
        ("d.test", "/*", 0.5, "allow"): 1,
    }


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_random_url_purities_match_recursive_reference(request, session):
    rng, pages = Random(5), []
    for key in range(4000):
        depth = rng.randrange(9)
        segments = rng.choices(
            ["tag", "go", "p7", "", *SEGMENT_NAMES], [30, 30, 9, 3] + [1] * 24, k=depth
        )
        is_bad = rng.random() < (
            0.95 if "tag" in segments[1::2] else 0.5 if "go" in segments else 0.05
        )
        path = "".join(f"/{segment}" for segment in segments)
        pages.append(
            (key, rng.choice("aaaab"), path, rng.choice([is_bad, is_bad, None]))
        )
    rows = [(key, f"https://{host}{path}", label) for key, host, path, label in pages]
    classified_df = classify_urls(
        table(request.getfixturevalue(session), PAGE_SCHEMA, rows), is_bad=col("spam")
    )
    assert dict(
        count_row_occurrences(classified_df, "page_id", "purity").keys()
    ) == reference_page_purities(pages)


def test_branches_split_at_any_depth_without_a_job_per_level(spark):
    job_counts, sc = set(), spark.sparkContext
    for depth in (1, 6, 300):
        prefix = "https://a.test" + "/x" * depth
        rows = [
            (0, f"{prefix}/{category}/{name}", category == "spam")
            for category in ("spam", "good")
            for name in SEGMENT_NAMES
        ]
        sc.setLocalProperty("spark.jobGroup.id", f"depth {depth}")
        classified_df = classify_urls(
            table(spark, PAGE_SCHEMA, rows), is_bad=col("spam")
        )
        verdicts = count_row_occurrences(
            classified_df.select(
                col("path").contains("spam").alias("is_spam"), "verdict"
            )
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert verdicts == {(True, "block"): 24, (False, "allow"): 24}
        job_counts.add(len(sc.statusTracker().getJobIdsForGroup(f"depth {depth}")))
    # With adaptive query execution, the job count varies slightly with stage completion order.
    assert max(job_counts) - min(job_counts) <= 5


def test_verdicts_use_longest_matching_rule_and_fall_back_to_templates(spark, data_dir):
    def match_longest_rule(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        host_rules = [
            rule for rule in URL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in host_rules
            if path.startswith(rule.path)
        ]
        return (
            host,
            path,
            *max(matches, key=lambda match: len(match[0]), default=(None, None)),
        )

    pages = [
        (key, *match_longest_rule(url))
        for key, url in read_table_rows(data_dir, "pages", "page_id", "url")
    ]
    purities = reference_page_purities(
        [(*page, verdict and verdict == "block") for *page, _, verdict in pages]
    )
    template_verdicts = {
        key: "block" if purity >= 0.8 else "allow" for key, purity in purities.items()
    }
    expected = [
        (key, *page, rule_verdict or template_verdicts[key], purities[key])
        for key, *page, rule_verdict in pages
    ]
    assert sorted(
        count_row_occurrences(url_verdicts(spark, data_dir).drop("template")).elements()
    ) == sorted(expected)
