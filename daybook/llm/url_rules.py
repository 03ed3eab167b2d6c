"""URL allowlists and blocklists, matched by equi-joins on hashes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import sql_list, named_exprs
from daybook.llm.documents import ascii_lower, pack_input_columns, unpack_input_columns
from daybook.llm.execution import lookup_join, materialize

ALLOW, BLOCK = "allow", "block"

PREFIX_BYTES = 4

_HOST_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"

# Hosts and paths never contain a question mark, so it is an unambiguous delimiter.
_DIGEST_EXPR = "unhex(sha2(concat(host, '?', path), 256))"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of (verdict, host, path) rules."""
    rules_array = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(
        F.explode(rules_array).alias("rule")
    )
    return exploded.select(
        *named_exprs(verdict="rule[0]", host="rule[1]", path="rule[2]")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the best matching `rule` and the `verdict`.

    The host follows the first `://` and is ASCII-lowercased; the path runs from there to the query or
    fragment. A rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a prefix
    of the URL's path. The longest rule takes precedence; ties prefer block over allow, then the longer host.

    Each URL is expanded into host suffixes and path prefixes of the lengths that occur in the rules. These
    are semi-joined with the rules' short hash prefixes, which Spark can still broadcast when the full rules
    are far too large. The few remaining candidates are verified against the full SHA-256 digests.

    A null URL or one without `://` gets an empty host and path. If no rule matches, `rule` is null and the
    verdict is `default`. Each input row yields one output row, including duplicates. A rule without a host
    or verdict is ignored, a null path matches every path, and an unknown verdict raises an error.
    """
    hashed_rules = materialize(_hash_rules(rules), "url_rules")
    rule_lengths = hashed_rules.selectExpr(
        "collect_set(labels)", "collect_set(path_length)"
    ).first()
    label_counts, path_lengths = (sorted(lengths) or [1] for lengths in rule_lengths)

    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_PATH_PATTERN}, {group}), '')"
        for group in (1, 2)
    )
    parsed = pack_input_columns(pages, host=host, path=path).withColumn(
        "host", F.expr(ascii_lower("host"))
    )
    # Truncate URLs to what a rule can match. A large host's pages share few join keys, each evaluated once.
    join_keys = {
        "host_stem": f"substring_index(host, '.', -{label_counts[-1]})",
        "path_stem": f"left(path, {path_lengths[-1]})",
    }
    keyed_pages = parsed.select("*", *named_exprs(**join_keys))

    digest_prefix = named_exprs(prefix=f"substring(digest, 1, {prefix_bytes})")
    best_matches = (
        _generate_candidate_digests(
            keyed_pages.select(*join_keys).distinct(), label_counts, path_lengths
        )
        .select("*", *digest_prefix)
        .join(hashed_rules.select(*digest_prefix).distinct(), "prefix", "left_semi")
        .join(hashed_rules, "digest")
        .groupBy(*join_keys)
        .agg(*named_exprs(winner="max(precedence)"))
    )
    return unpack_input_columns(
        lookup_join(keyed_pages, best_matches, join_keys, "left").withColumn(
            "otherwise", F.lit(default)
        ),
        host="host",
        path="path",
        rule="winner.rule",
        verdict="coalesce(winner.verdict, otherwise)",
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule digest, with a struct that sorts by rule precedence."""
    verdict = f"IF(verdict IN ('{ALLOW}', '{BLOCK}'), verdict, raise_error('unknown verdict: ' || verdict))"
    precedence_fields = f"length(host || path), verdict = '{BLOCK}', length(host), host || path AS rule, verdict"
    return (
        rules.where("host <> '' AND verdict IS NOT NULL")
        .select(
            *named_exprs(
                verdict=verdict, host=ascii_lower("host"), path="coalesce(path, '')"
            )
        )
        .groupBy(
            *named_exprs(
                digest=_DIGEST_EXPR,
                labels="size(split(host, '[.]'))",
                path_length="length(path)",
            )
        )
        .agg(*named_exprs(precedence=f"max(struct({precedence_fields}))"))
    )


def _generate_candidate_digests(
    url_keys: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Return a digest for every combination of host suffix and path prefix."""
    host_suffixes = sql_list(
        f"substring_index(host_stem, '.', -{count})" for count in label_counts
    )
    prefix_lengths = (
        f"filter(array({sql_list(path_lengths)}), n -> n <= length(path_stem))"
    )
    return (
        url_keys.select(
            "*", *named_exprs(host=f"explode(array_distinct(array({host_suffixes})))")
        )
        .select(
            "*",
            *named_exprs(
                path=f"explode(transform({prefix_lengths}, n -> left(path_stem, n)))"
            ),
        )
        .select(*url_keys.columns, *named_exprs(digest=_DIGEST_EXPR))
    )
