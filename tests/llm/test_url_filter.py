import random

import pytest

from statmill.llm import url_filter
from statmill.llm.queries import url_verdicts
from statmill.llm.url_filter import drop_blocked, evaluate_urls
from tests.llm.corpus import (
    assert_rows,
    assert_matches_sql,
    with_conflicting_columns,
    create_df,
)


def create_pages_df(spark, rows):
    return create_df(spark, list(rows), "page_id bigint, url string")


def create_rules_df(spark, rows):
    return create_df(spark, rows, "host string, path string, verdict string")


def test_url_verdicts_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(url_verdicts(spark, medium_dir), "url_verdicts", medium_dir)


def test_matches_brute_force_despite_prefix_collisions(spark, monkeypatch, either_join):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rng = random.Random(1)

    def generate_host_and_path(
        max_labels: int, max_path_length: int
    ) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (*generate_host_and_path(3, 5), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    url_parts = [generate_host_and_path(5, 8) for _ in range(600)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(h + p), verdict, len(h), h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
        expected.append((page_id, host, path, rule, verdict))
    pages = create_pages_df(
        spark, enumerate(f"http://{host}{path}?q=/x" for host, path in url_parts)
    )
    assert_rows(evaluate_urls(pages, create_rules_df(spark, rules)), expected)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Net", "/es/", "block"),
        ("net", "/es/", "allow"),
        (None, "/", "block"),
        ("org", None, "block"),
    ]
    long_host = "a." * 20_000 + "net"
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("x.net/es/", "", "", None),
        ("HTTP://É.NET/es/A#b?c", "É.net", "/es/A", "net/es/"),
        ("http://x.net/ES/", "x.net", "/ES/", None),
        ("http://subnet/es/", "subnet", "/es/", None),
        ("http://x.net?u=http://y.net/es/", "x.net", "", None),
        ("http://x.org", "x.org", "", "org"),
        ("http://x.org", "x.org", "", "org"),
        (
            f"http://{long_host}/es/{'d/' * 50_000}",
            long_host,
            f"/es/{'d/' * 50_000}",
            "net/es/",
        ),
    ]
    pages = with_conflicting_columns(
        create_pages_df(spark, [(None, url) for url, *_ in cases])
    )
    assert_rows(
        evaluate_urls(pages, create_rules_df(spark, rules)),
        [
            (None, host, path, rule, "block" if rule else "allow")
            for _, host, path, rule in cases
        ],
    )
    allowed = drop_blocked(pages, create_rules_df(spark, rules))
    assert allowed.columns == pages.columns
    assert_rows(
        allowed.select("url", "verdict"),
        [(case[0], "extra") for case in cases if not case[3]],
    )


def test_accepts_empty_tables_and_rejects_unknown_verdicts(spark):
    page = create_pages_df(spark, [(1, "http://a/b")])
    assert_rows(
        evaluate_urls(page, create_rules_df(spark, []), "block"),
        [(1, "a", "/b", None, "block")],
    )
    assert evaluate_urls(
        create_pages_df(spark, []), create_rules_df(spark, [("a", "/", "block")])
    ).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        evaluate_urls(page, create_rules_df(spark, [("a", "/", "deny")]))
