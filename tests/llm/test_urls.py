"""Tests for URL filtering rules and learned URL templates. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, split

from launchlens.llm.urls import (
    ALLOW,
    BLOCK,
    PAGE_RULES,
    UrlRule,
    filter_urls,
    extract_main_text,
    url_verdicts,
)
from tests.llm.corpora import create_df, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows


def build_reference_tree(urls):
    """Compute the expected template and purity for each ``(host, segments, label)`` in pure Python."""

    def normalize_segment(segment):
        return (
            "*" + "".join(re.findall(r"\.[A-Za-z]{1,5}$", segment))
            if re.search("[0-9]", segment)
            else segment
        )

    def have_similar_rates(left, right):
        pooled = mean(left + right)
        return abs(mean(left) - mean(right)) <= 2.58 * math.sqrt(
            pooled * (1 - pooled) * (1 / len(left) + 1 / len(right))
        )

    url_nodes = [
        [
            (host, depth, normalize_segment(segment))
            for depth, segment in enumerate(segments)
        ]
        for host, segments, _ in urls
    ]
    support = Counter(node for nodes in url_nodes for node in nodes)
    paths = [
        (nodes[0][0], *(node[2] if support[node] >= 3 else "*" for node in nodes))
        for nodes in url_nodes
    ]
    labelled = [
        (path, label) for path, (_, _, label) in zip(paths, urls) if label is not None
    ]

    children = defaultdict(lambda: defaultdict(list))
    merged_names = {}
    for path, label in labelled:
        for depth in range(1, len(path)):
            children[path[:depth]][path[depth]].append(label)
    for parent, branches in children.items():
        top_segment = max(
            branches, key=lambda segment: (len(branches[segment]), segment)
        )
        for segment in branches.keys() - {top_segment}:
            if have_similar_rates(branches[segment], branches[top_segment]):
                merged_names[(*parent, segment)] = merged_names[
                    (*parent, top_segment)
                ] = f"{{{top_segment},...}}"

    def build_template(path):
        return "".join(
            "/" + merged_names.get(path[: depth + 1], path[depth])
            for depth in range(1, len(path))
        )

    prior = mean(label for _, label in labelled)
    leaves = defaultdict(list)
    for path, label in labelled:
        leaves[path[0], build_template(path)].append(label)
    leaf_labels = (leaves[path[0], build_template(path)] for path in paths)
    return [
        (build_template(path), (sum(labels) + 5 * prior) / (len(labels) + 5))
        for path, labels in zip(paths, leaf_labels)
    ]


def test_templates_and_purities_match_reference_on_random_urls(spark):
    rng, urls = random.Random(1), []
    for _ in range(3000):
        choices = [
            "news",
            "tag",
            "shop",
            "",
            f"p{rng.randrange(99)}.html",
            str(rng.randrange(99)),
            generate_text(rng, 1),
        ]
        segments = rng.choices(choices, k=rng.randint(1, 4))
        is_good = rng.random() < (0.05 if "tag" in segments[:2] else 0.4)
        urls.append(
            (
                rng.choice("aaab") + ".org",
                segments,
                is_good if rng.random() < 0.8 else None,
            )
        )
    rows = [
        (i, f"http://{host}/{'/'.join(path)}", label)
        for i, (host, path, label) in enumerate(urls)
    ]
    urls_df = create_df(spark, rows, "number long, url string, label boolean")

    results = sorted(filter_urls(urls_df, [], col("label")).collect())
    expected = build_reference_tree(urls)
    prior = mean(label for _, _, label in urls if label is not None)
    assert [(row.template, pytest.approx(row.purity)) for row in results] == expected
    assert [row.verdict == BLOCK for row in results] == [
        purity / prior < 0.5 for _, purity in expected
    ]
    assert 100 < sum(row.verdict == BLOCK for row in results) < 1000


def test_extract_main_text_removes_boilerplate(spark):
    html = '<title>t</title><SCRIPT>a="</p>"</script ><nav id=n><p>menu</nav><!-- <p>x --><p>o<b>n</b>e<br>two<footer>c'
    (text,) = spark.range(1).select(extract_main_text(lit(html))).first()
    assert text.strip() == "one\ntwo"


def test_url_verdicts_blocks_low_quality_templates_and_allows_sibling(spark, tmp_path):
    rng = random.Random(2)
    menu = generate_text(rng, 200)
    content_generators = {
        "articles": lambda: generate_text(rng, 120),
        "deals": lambda: "buy cheap now " * 60,
        "stubs": lambda: "soon",
    }
    pages = [
        (
            f"http://shop.org/{section}/{i}",
            f"<nav>{menu}</nav><p>{generate_content()}</p>" if i % 5 else None,
        )
        for section, generate_content in content_generators.items()
        for i in range(60 if section == "articles" else 30)
    ]
    pages += [
        ("http://shop.org/articles/99", ""),
        ("http://new.org/never/fetched", None),
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    create_df(spark, rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    section = split("path", "/")[1]
    assert collect_sorted_rows(
        url_verdicts(spark, str(tmp_path)).groupBy(section, "rule", "verdict").count()
    ) == [
        ("articles", None, ALLOW, 61),
        ("deals", None, BLOCK, 30),
        ("never", None, ALLOW, 1),
        ("stubs", None, BLOCK, 30),
    ]


def test_longest_matching_rule_takes_precedence(spark):
    deep_path = "/a" * 300_000
    expected = {
        "http://WWW.Example.com/en/x?q=/": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "://xwww.example.com/en/#top": (
            "xwww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, ALLOW),
        "http://net/es/\nÉ": ("net", "/es/\nÉ", "net/es/", BLOCK),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, ALLOW),
        "http://tie.org/": ("tie.org", "/", "tie.org/", BLOCK),
        f"http://deep.org{deep_path}": ("deep.org", deep_path, None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    urls_df = with_conflicting_columns(
        create_df(spark, [(url,) for url in expected] * 2, "url string"),
        "host",
        "verdict",
        "template",
    )
    rules = [*PAGE_RULES, UrlRule(ALLOW, "tie.org"), UrlRule(BLOCK, "tie.org")]
    results = filter_urls(urls_df, rules, lit(None)).collect()
    assert len(results) == 2 * len(expected) and {
        (row.purity, row.shape) for row in results
    } == {(1, "mine")}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in results
    } == expected


def test_templates_propagate_labels_to_unlabelled_urls(spark):
    def make_slug(number):
        return "".join(chr(ord("a") + int(digit)) for digit in str(number))

    cases = {
        "http://a.org/news/{n}.html": (True, "/{news,...}/*.html"),
        "http://a.org/blog/{n}.html": (True, "/{news,...}/*.html"),
        "http://a.org/user/{slug}/posts": (True, "/user/*/posts"),
        "http://a.org/user/{slug}/likes": (False, "/user/*/likes"),
        "http://a.org/tag/{slug}x": (False, "/tag/*"),
        "http://b.org/tag/{slug}": (True, "/tag/*"),
    }
    rows = [
        (
            pattern.format(n=n, slug=make_slug(n)),
            is_good if n % 4 else None,
            is_good,
            template,
        )
        for pattern, (is_good, template) in cases.items()
        for n in range(3000 if "news" in pattern else 40)
    ]
    rows.append(("http://c.org/one-bad-label", False, True, "/*"))
    urls_df = create_df(
        spark, rows, "url string, label boolean, allowed boolean, expected string"
    )
    results = filter_urls(urls_df, [], col("label")).collect()
    assert len(results) == len(rows)
    assert all(
        (row.template, row.verdict == ALLOW) == (row.expected, row.allowed)
        for row in results
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(create_df(spark, [], "url string"), PAGE_RULES, lit(True)).collect()
        == []
    )


def test_every_sample_page_has_a_verdict(spark, sample):
    verdicts_df = url_verdicts(spark, sample).filter(col("verdict").isin(ALLOW, BLOCK))
    assert collect_sorted_rows(verdicts_df, "page_id") == collect_sorted_rows(
        spark.read.parquet(f"{sample}/pages.parquet"), "page_id"
    )
