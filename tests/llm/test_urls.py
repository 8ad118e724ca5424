import re
from itertools import product
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from curbside.llm import queries, sql
from curbside.llm.filters.urls import ALLOW, BLOCK, classify_urls, create_rules_df
from tests.llm.corpora import assert_matches_sql
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows


def pages(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_classifies_edge_case_urls(spark):
    long_host = "a." * 5000 + "org"
    long_path = "/fr/" + "x/" * 5000
    expected = [
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("a.net/x", "", "", None, ALLOW),
        ("file:///x.net/", "", "/x.net/", None, ALLOW),
        ("http://a.net", "a.net", "", None, ALLOW),
        ("http://a.net?to=/x", "a.net", "", None, ALLOW),
        ("http://a.net:80/", "a.net:80", "/", None, ALLOW),
        ("http://planet/", "planet", "/", None, ALLOW),
        ("://NET/\n#x", "net", "/\n", "net/", BLOCK),
        (
            "http://É.Example.NET/en/a?b",
            "É.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        (
            "x://example.com/de/://net/",
            "example.com",
            "/de/://net/",
            "example.com/de/",
            BLOCK,
        ),
        (f"http://{long_host}{long_path}", long_host, long_path, "org/fr/", ALLOW),
    ]
    urls = pages(spark, [row[0] for row in expected])
    assert_rows_equal(
        classify_urls(urls, create_rules_df(spark, queries.URL_RULES)), expected
    )


def test_overlapping_rules_match_brute_force_without_broadcast(spark, nothing_is_small):
    rng = Random(0)
    hosts = [
        ".".join(labels) for n in (1, 2, 3) for labels in product(["a", "ba"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(part) for n in range(4) for part in product("x/", repeat=n)),
    ]
    host_path_pairs = list(product(hosts, paths))
    rules = [
        (rng.choice([ALLOW, BLOCK]), *rng.choice(host_path_pairs)) for _ in range(90)
    ]

    def get_expected_row(host, path):
        matches = [
            (
                len(domain + path_prefix),
                len(domain),
                action == BLOCK,
                domain + path_prefix,
                action,
            )
            for action, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return (host, path, *(max(matches)[3:] if matches else (None, BLOCK)))

    urls = pages(spark, [f"https://{host}{path}" for host, path in host_path_pairs * 3])
    classified_df = classify_urls(
        urls, create_rules_df(spark, rules), default=BLOCK
    ).drop("url")
    assert_rows_equal(
        classified_df, [get_expected_row(*pair) for pair in host_path_pairs * 3]
    )


def test_handles_empty_tables_and_conflicting_columns(spark):
    conflicting_columns = {name: lit("own") for name in ("HOST", "digest", "_url0")}
    urls = pages(spark, ["http://a.net/"]).withColumns(conflicting_columns)
    classified_df = classify_urls(urls, create_rules_df(spark, [])).select(
        *conflicting_columns, "verdict"
    )
    assert collect_sorted_rows(classified_df) == [("a.net", "own", "own", ALLOW)]
    assert classify_urls(
        urls.limit(0), create_rules_df(spark, queries.URL_RULES)
    ).isEmpty()


def test_unknown_rule_action_raises(spark):
    with pytest.raises(PySparkException, match="Unknown rule action: deny"):
        classify_urls(
            pages(spark, ["http://a.net/"]),
            create_rules_df(spark, [("deny", "net", "/")]),
        )


def test_query_matches_sql_without_python_udfs(spark, large_data):
    classified_df = queries.url_verdicts(spark, large_data)
    assert_matches_sql(classified_df, sql.URL_VERDICTS, large_data, "pages")
    assert not re.search("Python|Arrow|Pandas|html", get_query_plan(classified_df))
