from collections import Counter

import pytest

from daybook.llm.url_rules import apply_url_rules, create_rule_table
from tests.llm.corpora import collect_row_counts, with_conflicting_columns

RULES = [
    ("allow", "org", "/"),
    ("block", "Example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("block", "example.org", "/en/1"),
    ("allow", "a.example.org", "/en/12"),
    ("allow", "tie.test", "/"),
    ("block", "tie.test", "/"),
    ("block", "any.test", None),
    ("block", None, "/"),
    (None, "net", "/"),
]

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("https://example.org", "example.org", "", None, "allow"),
    (
        "https://EXAMPLE.org/es/x?u=http://b.org/#c",
        "example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("https://É.example.org/ES/", "É.example.org", "/ES/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    (
        "https://b.example.org/en/123",
        "b.example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    (
        "https://b.a.example.org/en/123",
        "b.a.example.org",
        "/en/123",
        "a.example.org/en/12",
        "allow",
    ),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("https://example.org.net/es/", "example.org.net", "/es/", None, "allow"),
    ("x://org/", "org", "/", "org/", "allow"),
    ("x://tie.test/", "tie.test", "/", "tie.test/", "block"),
    ("x://any.test#top", "any.test", "", "any.test", "block"),
    (
        f"x://{'a.' * 9000}example.org/es/{'b' * 90_000}",
        f"{'a.' * 9000}example.org",
        f"/es/{'b' * 90_000}",
        "example.org/es/",
        "block",
    ),
]


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        spark.createDataFrame(
            [(None, url, "old") for url in urls],
            "page_id long, url string, Host string",
        )
    )


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_url_rules(
        create_pages_df(spark, [case[0] for case in CASES * 2]),
        create_rule_table(spark, RULES),
    )
    assert collect_row_counts(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == Counter(CASES * 2)
    assert "Host" not in result_df.columns


def test_hash_prefix_collisions_do_not_cause_false_matches(spark):
    rules_df = spark.range(0, 2000, 2).selectExpr(
        "'allow' AS verdict", "id || '.test' AS host", "'/' AS path"
    )
    pages_df = spark.range(2000).selectExpr("id", "'x://' || id || '.test/' AS url")
    verdicts = (
        apply_url_rules(pages_df, rules_df, default="block", prefix_bytes=1)
        .select("id", "verdict")
        .collect()
    )
    assert dict(verdicts) == {
        page_id: "block" if page_id % 2 else "allow" for page_id in range(2000)
    }


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    pages_df = create_pages_df(spark, ["x://org/"])
    assert (
        apply_url_rules(pages_df.limit(0), create_rule_table(spark, RULES)).collect()
        == []
    )
    assert collect_row_counts(
        apply_url_rules(pages_df, create_rule_table(spark, [])), "rule", "verdict"
    ) == {(None, "allow"): 1}
    with pytest.raises(Exception, match="unknown verdict"):
        apply_url_rules(pages_df, create_rule_table(spark, [("maybe", "org", "/")]))
