"""Test per-host boilerplate removal against a reference line-count implementation."""

import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)
from turnout.llm import queries
from turnout.llm.boilerplate import drop_boilerplate
from turnout.llm.pages import extract_host, extract_visible_text
from turnout.operators.frames import create_local_frame


def make_pages_df(spark, rows):
    return create_local_frame(spark, rows, "page_id long, host string, text string")


def reference_drop_boilerplate(rows, ratio):
    pages_per_host = Counter(host for _, host, _ in rows)
    pages_per_line = Counter(
        (host, line)
        for _, host, text in rows
        for line in {line.strip() for line in (text or "").split("\n")}
        if line and host is not None
    )
    for page_id, host, text in rows:
        lines = text.split("\n") if text else []
        max_pages = max(1, ratio * pages_per_host[host])
        content_lines = [
            line for line in lines if pages_per_line[host, line.strip()] <= max_pages
        ]
        yield page_id, host, text and "\n".join(content_lines), len(lines), len(
            lines
        ) - len(content_lines)


def test_line_frequency_is_computed_per_host(spark):
    rows = [
        (1, "a", "Menu\nhalf\nfirst\n Menu\r"),
        (2, "a", "Menu\nhalf\n\nsecond"),
        (3, "a", "Menu\n\n"),
        (4, "a", "own\nown\nown\n"),
        (5, "b", "Menu"),
    ]
    assert sort_rows(drop_boilerplate(make_pages_df(spark, rows))) == [
        (1, "a", "half\nfirst", 4, 2),
        (2, "a", "half\n\nsecond", 4, 1),
        (3, "a", "\n", 3, 1),
        (4, "a", "own\nown\nown\n", 4, 0),
        (5, "b", "Menu", 1, 0),
    ]


@pytest.mark.parametrize("session, ratio", [("spark", 0.5), ("crowded", 0.25)])
def test_edge_cases_and_skewed_host_match_reference(request, session, ratio):
    rng = random.Random(1)
    lines = ["Home", "Home ", "home", "", "© é", *(f"line {i}" for i in range(6))]
    long_page = "\n".join(map(str, range(20_000)))
    hosts = rng.choices(["hot", "hot", "b", "c", "", None], k=90)
    rows = [(*page, "\n".join(rng.choices(lines, k=7))) for page in enumerate(hosts)]
    rows += [(None, "hot", None), (91, "b", ""), *[(92, "long", long_page)] * 2]
    result = drop_boilerplate(
        make_pages_df(request.getfixturevalue(session), rows), ratio
    )
    assert sort_rows(result) == sort_rows(reference_drop_boilerplate(rows, ratio))


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    input_df = with_conflicting_columns(
        make_pages_df(spark, [(1, "a", "x\ny"), (2, "a", "x")])
    )
    result = drop_boilerplate(input_df.withColumn("N_Lines", F.lit("old")))
    assert result.columns == [*input_df.columns, "n_lines", "n_dropped"]
    assert sort_rows(result) == [
        (1, "a", "y", *CONFLICTING_COLUMNS, 2, 1),
        (2, "a", "", *CONFLICTING_COLUMNS, 1, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(make_pages_df(spark, [])).collect() == []


def test_extract_host(spark):
    expected_hosts = {
        "HTTPS://WWW.Example.org:8080/a?b=//c": "www.example.org",
        "http://someone@example.org./#top": "example.org",
        "//example.net": "example.net",
        "http://[::1]:80/": "[::1]",
        "no address": None,
        "file:///page": None,
        None: None,
    }
    urls_df = create_local_frame(
        spark, [(url,) for url in expected_hosts], "url string"
    )
    assert (
        dict(urls_df.select("url", extract_host(F.col("url"))).collect())
        == expected_hosts
    )


def test_extract_visible_text(spark):
    # The malformed markup is synthetic test data.
    expected_texts = {
        '<script>var t="</p>";</script><P>a <b>b</b><br>c &amp; d<!-- <p>e -->': "a b\nc & d",
        "<ul><li> x </li><li></li><li>&lt;p&gt;</li></ul><style>p{": "x\n<p>",
        "1 < 2 and 3 > 2": "1 < 2 and 3 > 2",
        "&#" + "9" * 5000 + ";": "\ufffd",
        "<" * 50_000: "<" * 50_000,
        "": "",
        None: None,
    }
    html_df = create_local_frame(
        spark, [(page,) for page in expected_texts], "html string"
    )
    assert (
        dict(html_df.select("html", extract_visible_text(F.col("html"))).collect())
        == expected_texts
    )


def test_query_keeps_all_pages_and_drops_menus(spark, medium_dir):
    rows = queries.pages_without_boilerplate(spark, medium_dir).collect()
    assert len(rows) == spark.read.parquet(f"{medium_dir}/pages.parquet").count()
    assert 0 < sum(row.n_dropped for row in rows) < sum(row.n_lines for row in rows) / 2
    assert not any("<p>" in row.text or "track(" in row.text for row in rows)


def test_query_drops_rotating_menus_on_largest_host(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pages = read_table_rows(data_dir, "pages", "page_id", "url", "html")
    ((largest_host, _),) = Counter(
        urlsplit(url).hostname for _, url, _ in pages
    ).most_common(1)
    result = queries.pages_without_boilerplate(spark, data_dir).filter(
        F.col("host") == largest_host
    )
    retained_lines = {row.page_id: row.text.split("\n") for row in result.collect()}

    def compute_retention_rate(pattern):
        is_retained = [
            line.strip() in retained_lines[page_id]
            for page_id, _, html in pages
            if page_id in retained_lines
            for line in re.findall(pattern, html)
        ]
        return sum(is_retained) / len(is_retained)

    assert compute_retention_rate(r"<li><a [^<>]*>([^<&]+)</a></li>") < 0.05
    assert compute_retention_rate(r"<p>([^<&\n]+)</p>") > 0.8
