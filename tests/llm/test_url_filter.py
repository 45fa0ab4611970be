import random
import re
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import functions as F

from laurelink.llm import jobs, url_filter
from laurelink.llm.url_filter import UrlRule, classify_urls
from laurelink.session import create_literal_df
from laurelink.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import SYLLABLES


def pages(spark, rows):
    df = create_literal_df(spark, rows, "page_id long, url string, label boolean")
    return df.selectExpr(
        "*", "1 AS host", "2 AS path", "3 AS good", "4 AS template", "5 AS salt"
    )


def reference_rule_match(page_id, url):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
    )
    return (
        page_id,
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule and best_rule.verdict,
    )


def collect_rule_matches(classified_df):
    return collect_rows(
        classified_df.selectExpr(
            "page_id",
            "host",
            "path",
            "rule",
            "if(rule IS NULL, NULL, verdict) AS verdict",
        )
    )


def test_edge_case_urls_use_longest_matching_rule(spark):
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://",
            "http:///only/path",
            "http://ORG",
            "http://org/",
        ),
        *(
            "HTTP://WWW.Example.ORG/es/1",
            "http://example.org/ES/",
            "http://example.org/es",
            "http://xexample.org/es/",
        ),
        *(
            "http://example.org/en/12?x=/es/",
            "http://example.org?/es/",
            "http://a.com#/de/",
            "http://a.com:80/de/",
        ),
        *(
            "x://É.com/de/a\nb://c.org/",
            "http://a.com/fr/" + "deep/" * 5000,
            "http://a.com//de/",
            "http://u@com/de/",
        ),
    ]
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[8])]
    unlabelled_df = pages(spark, [(*row, None) for row in rows])
    classified_df = classify_urls(unlabelled_df, F.col("label"), jobs.URL_RULES)
    assert_same_rows(
        collect_rule_matches(classified_df),
        [reference_rule_match(*row) for row in rows],
    )
    assert classified_df.where("rule IS NULL AND verdict <> 'allow'").isEmpty()
    assert classify_urls(pages(spark, []), F.col("label"), []).count() == 0


def test_templates_propagate_labels_to_unlabelled_pages(shuffling_spark):
    rng, rows, expected = random.Random(0), [], []
    # Each entry is (synthetic URL pattern, fraction of bad pages, expected template, expected verdict).
    sections = [
        ("a.test/news/{number}/{slug}", 0.0, "/{blog,+1}/*/*", "allow"),
        ("a.test/blog/{number}/{slug}", 0.0, "/{blog,+1}/*/*", "allow"),
        ("a.test/tag/{slug}", 1.0, "/tag/*", "block"),
        ("a.test/tag/keep{slug}", 1.0, "/tag/*", "allow"),
        ("a.test/item/{number}/view", 0.0, "/item/*/view", "allow"),
        (
            "a.test/item/{number}/print-{number}.html",
            1.0,
            "/item/*/print-*.html",
            "block",
        ),
        ("b.test/tag/{slug}", 0.3, "/tag/*", "allow"),
        ("c.test/ads/{number}", 1.0, "/ads/*", "block"),
        ("c.test/about/{number}", None, "/about/*", "allow"),
    ]
    for pattern, bad_rate, template, verdict in sections:
        for index in range(120):
            url = pattern.format(
                number=rng.randrange(10**6), slug="".join(rng.choices(SYLLABLES, k=6))
            )
            label = (
                rng.random() >= bad_rate
                if bad_rate is not None and index < 40
                else None
            )
            rows.append((len(rows), f"https://{url}", label))
            expected.append((len(expected), template, verdict))
    rows += [(-1, "https://d.test/one-bad-label", False), (-2, "https://d.test/", None)]
    expected += [(-1, "/*", "allow"), (-2, "/", "allow")]
    rules = [
        UrlRule("allow", "a.test", "/tag/keep"),
        UrlRule("block", "a.test", "/tag/keep"),
    ]
    classified_df = classify_urls(pages(shuffling_spark, rows), F.col("label"), rules)
    assert_same_rows(
        collect_rows(classified_df.select("page_id", "template", "verdict")), expected
    )


def tally(subtree_pages):
    labels = [label for _, _, label in subtree_pages if label is not None]
    return len(labels), labels.count(False)


def chi_square(left, right):
    (n, left_bad), (m, right_bad) = tally(left), tally(right)
    denominator = n * m * (left_bad + right_bad) * (n + m - left_bad - right_bad)
    return (
        (n + m)
        * (left_bad * (m - right_bad) - right_bad * (n - left_bad)) ** 2
        / denominator
        if denominator
        else 0
    )


def reference_branches(subtree_pages, depth):
    """Return a mapping from branch name to pages at the given path depth."""
    children = defaultdict(list)
    bins = defaultdict(list)
    for page in subtree_pages:
        children[page[1][depth]].append(page)
    for segment, members in children.items():
        num_labelled, num_bad = tally(members)
        is_variable = len(members) < 5 or segment == "*"
        bins[
            (
                -1
                if is_variable
                else (
                    segment
                    if num_labelled < 5
                    else int(20 * num_bad / num_labelled + 0.5)
                )
            )
        ] += members
    groups = [([key], members) for key, members in bins.items()]
    ranked = [group for group in groups if tally(group[1])[0] >= 5]
    ranked.sort(key=lambda group: (tally(group[1])[1] / tally(group[1])[0], group[0]))
    while (
        scores := [chi_square(left[1], right[1]) for left, right in pairwise(ranked)]
    ) and min(scores) < 6.63:
        index = scores.index(min(scores))
        ranked[index : index + 2] = [
            (
                ranked[index][0] + ranked[index + 1][0],
                ranked[index][1] + ranked[index + 1][1],
            )
        ]
    branches = {}
    for keys, members in ranked + [group for group in groups if tally(group[1])[0] < 5]:
        first, *others = sorted({page[1][depth] for page in members})
        branches[
            "*" if -1 in keys else f"{{{first},+{len(others)}}}" if others else first
        ] = members
    return branches


def reference_tree_verdicts(rows):
    """Return each page's ID, verdict, template and smoothed bad-label rate by traversing one path tree per host."""
    pages_by_host, results = defaultdict(list), []
    for page_id, url, label in rows:
        _, host, path, _, verdict = reference_rule_match(page_id, url)
        normalized_path = re.sub(r"[0-9a-fA-F-]{16,}|[0-9]+", "*", path)
        pages_by_host[host].append(
            (
                (page_id, verdict),
                [segment for segment in normalized_path.split("/") if segment],
                label,
            )
        )
    nodes = [(subtree_pages, 0, "") for subtree_pages in pages_by_host.values()]
    for subtree_pages, depth, template in nodes:
        terminal_pages = [page for page in subtree_pages if len(page[1]) == depth]
        bad_rate = (tally(terminal_pages)[1] + 1) / (tally(terminal_pages)[0] + 3)
        learned_verdict = "block" if bad_rate >= 0.75 else "allow"
        results += [
            (page_id, verdict or learned_verdict, template or "/", bad_rate)
            for (page_id, verdict), *_ in terminal_pages
        ]
        branches = reference_branches(
            [page for page in subtree_pages if len(page[1]) > depth], depth
        )
        nodes += [
            (members, depth + 1, f"{template}/{name}")
            for name, members in branches.items()
        ]
    return results


def collect_learned_verdicts(classified_df):
    return collect_rows(
        classified_df.select("page_id", "verdict", "template", "bad_share")
    )


def test_templates_match_reference_tree(spark):
    rng, rows = random.Random(1), []
    for page_id in range(6000):
        segment_choices = [
            "news",
            "shop",
            "tag",
            "x",
            "y",
            str(page_id),
            "".join(rng.choices(SYLLABLES, k=2)),
        ]
        segments = rng.choices(
            segment_choices, [9, 6, 4, 2, 1, 3, 2], k=rng.randint(0, 4)
        )
        bad_rate = random.Random(str(segments[:2])).choice([0, 0.1, 0.5, 0.8, 1])
        label = rng.random() >= bad_rate if rng.random() < 0.6 else None
        rows.append(
            (page_id, f"http://{rng.choice('aab')}.test/{'/'.join(segments)}", label)
        )
    expected = reference_tree_verdicts(rows)
    assert_same_rows(
        collect_learned_verdicts(classify_urls(pages(spark, rows), F.col("label"), [])),
        expected,
    )
    assert 500 < sum(row[1] == "block" for row in expected) and any(
        "{" in row[2] for row in expected
    )


def test_iteration_count_is_independent_of_branch_depth(spark, monkeypatch):
    rows, calls, original_step = [], [], url_filter._past_next_fork
    monkeypatch.setattr(
        url_filter,
        "_past_next_fork",
        lambda *args: calls.append(1) or original_step(*args),
    )
    for depth in (0, 7, 49):
        for section, label in (("spam", False), ("news", True)):
            urls = [
                f"http://depth{depth}.test/{'run/' * depth}{section}/{n}"
                for n in range(100)
            ]
            rows += [
                (page_id, url, label) for page_id, url in enumerate(urls, len(rows))
            ]
    rows += [(-n, f"http://depth49.test/{'run/' * n}", None) for n in range(1, 49)]
    actual = collect_learned_verdicts(
        classify_urls(pages(spark, rows), F.col("label"), [])
    )
    assert_same_rows(actual, reference_tree_verdicts(rows))
    assert {row["page_id"] for row in actual if row["verdict"] == "block"} == {
        n for n, url, _ in rows if "spam" in url
    }
    assert len(calls) == 2


def test_job_matches_reference_rules_and_tree(spark, data_dir):
    input_dir = data_dir("sf0.01")
    urls = read_table(spark, input_dir, "pages").select("page_id", "url").collect()
    classified_df = jobs.filter_urls(spark, input_dir)
    assert_same_rows(
        collect_rule_matches(classified_df),
        [reference_rule_match(*row) for row in urls],
    )
    labels_by_doc_id = {
        row.doc_id: row.quality == 1
        for row in read_table(spark, input_dir, "labels").collect()
    }
    path_numbers = [re.findall("[0-9]+", reference_rule_match(*row)[2]) for row in urls]
    rows = [
        (*row, labels_by_doc_id.get(int(numbers[-1])) if numbers else None)
        for row, numbers in zip(urls, path_numbers, strict=True)
    ]
    assert_same_rows(
        collect_learned_verdicts(classified_df), reference_tree_verdicts(rows)
    )
