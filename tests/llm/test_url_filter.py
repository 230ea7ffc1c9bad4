import random

import pytest

from fleetmetrics.llm.queries import URL_RULES
from fleetmetrics.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from fleetmetrics.session import overriding
from tests.comparison import rows
from tests.llm.corpus import table


def apply_url_rules(
    spark, urls: list, rules: list = URL_RULES, **kwargs
) -> list[tuple]:
    pages = table(spark, "pages", list(enumerate(urls)))
    return [
        row[1:]
        for row in rows(classify_urls(pages, create_rule_table(spark, rules), **kwargs))
    ]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.b.Example.ORG/es/x?q#f": (
            "a.b.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=http://x.com/de/": ("example.org", "", None, ALLOW),
        "http://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", BLOCK),
        "http://x.com:80/de/": ("x.com:80", "/de/", None, ALLOW),
        "://com/de/": ("com", "/de/", "com/de/", BLOCK),
        "x.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert apply_url_rules(spark, list(cases)) == list(cases.values())


def test_shuffle_join_with_prefix_collisions_matches_brute_force(spark):
    rng = random.Random(0)

    def random_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [(rng.choice([ALLOW, BLOCK]), *random_host_path()) for _ in range(400)]
    host_paths = [random_host_path() for _ in range(300)]

    def classify_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            (len(h + p), verdict == BLOCK, len(h), h + p, verdict)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return host, path, *max(matching_rules, default=(None, BLOCK))[-2:]

    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        urls = [f"http://{host}{path}" for host, path in host_paths]
        actual = apply_url_rules(spark, urls, rules, default=BLOCK, prefix_bytes=1)
    assert actual == [classify_brute_force(*host_path) for host_path in host_paths]


def test_handles_malformed_rules_and_very_long_url(spark):
    rules = [
        (BLOCK, "NET", None),
        (ALLOW, "net", ""),
        (BLOCK, None, "/"),
        (None, "x.net", "/"),
    ]
    (result,) = apply_url_rules(
        spark, [f"http://{'x.' * 50_000}net{'/y' * 50_000}"], rules
    )
    assert result[2:] == ("net", BLOCK)


def test_preserves_rows_with_null_and_duplicate_ids(spark):
    records = [
        (None, "a://com/de/"),
        (None, "a://net/"),
        (1, "a://org/"),
        (1, "a://org/"),
    ]
    result_df = classify_urls(
        table(spark, "pages", records), create_rule_table(spark, URL_RULES)
    )
    expected = [(None, None), (None, "com/de/"), (1, "org/"), (1, "org/")]
    assert rows(result_df, "page_id", "rule") == expected


def test_handles_empty_tables(spark):
    assert apply_url_rules(spark, []) == []
    assert apply_url_rules(spark, ["a://org/"], []) == [("org", "/", None, ALLOW)]
