import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from modelwarden.llm import boosting, url_filter
from modelwarden.llm.queries import URL_RULES
from tests.llm.corpus import make_text, table

# All URLs here are synthetic test data.
URL_RULE_CASES = {
    "https://WWW.Example.com/en/a?x=/y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/#z": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/://com/": ("net", "/es/://com/", "net/es/", "block"),
    "http://example.com?q=/en/": ("example.com", "", None, None),
    "http://É.com:80/a\nb": ("É.com:80", "/a\nb", None, None),
    "http://a.org/" + "b" * 50_000: ("a.org", "/" + "b" * 50_000, None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id", "url", clashing="host verdict suffix entropy")


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    pages_df = make_pages_df(
        spark,
        [*enumerate(URL_RULE_CASES), (None, None), (0, next(iter(URL_RULE_CASES)))],
    )
    matched_df = url_filter.match_rules(pages_df, URL_RULES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict)
        for row in matched_df.collect()
    } == URL_RULE_CASES
    classified_rows = url_filter.classify_urls(
        pages_df, url_filter.fit(matched_df), URL_RULES
    ).collect()
    assert len(classified_rows) == len(URL_RULE_CASES) + 2
    for row in classified_rows:
        assert row.verdict == (
            URL_RULE_CASES[row.url][3]
            or ("block" if row.block_probability > 0.5 else "allow")
        )


def test_model_generalises_to_held_out_urls_without_python_udfs(spark, capsys):
    rng = random.Random(1)

    def make_url(page_id):
        name = make_text(1, page_id)
        spam_urls = [
            f"http://{name}.com/{rng.getrandbits(90)}",
            f"http://{name}.com/?a=1&b=2&c",
            f"http://{name}.biz/a",
        ]
        benign_url = (
            f"https://{name}.{rng.choice(['com', 'org'])}/{name}/{page_id % 50}"
        )
        return spam_urls[page_id % 3] if page_id % 2 else benign_url

    pages_df = make_pages_df(
        spark, [(page_id, make_url(page_id)) for page_id in range(1_500)]
    )
    label = when(col("page_id") % 2 == 1, "block").otherwise("allow")
    model = url_filter.fit(
        pages_df.filter("page_id < 1000").withColumn("verdict", label), sample_rows=600
    )
    held_out_df = url_filter.classify_urls(pages_df.filter("page_id >= 1000"), model)
    assert held_out_df.filter(col("verdict") == label).count() >= 490
    held_out_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_entropy_matches_shannon_formula(spark):
    text = "http://aab.é/😀😀"
    probs = [count / len(text) for count in Counter(text).values()]
    [(entropy,)] = (
        spark.range(1).select(url_filter._entropy(lit(sorted(text)))).collect()
    )
    assert entropy == pytest.approx(-sum(p * math.log2(p) for p in probs))


def test_boosting_learns_xor_interaction(spark):
    features = np.random.default_rng(0).random((600, 2))
    model = boosting.fit(
        features,
        (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6),
        ["a", "b"],
        trees=20,
        depth=3,
        rate=0.3,
    )
    corners_df = spark.sql(
        "values (0.1, 0.1), (0.9, 0.1), (0.1, 0.9), (0.9, 0.9) as corners(a, b)"
    )
    assert [
        row[0] for row in corners_df.select(model.probability() > 0.5).collect()
    ] == [False, True, True, False]


def test_empty_table_and_model_fit_without_labels(spark):
    model = url_filter.fit(make_pages_df(spark, []))
    assert url_filter.classify_urls(make_pages_df(spark, []), model).isEmpty()
    assert (
        url_filter.classify_urls(make_pages_df(spark, [(1, "http://a.org/")]), model)
        .first()
        .verdict
        == "allow"
    )
