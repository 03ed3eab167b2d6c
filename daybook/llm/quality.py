"""Quality filters whose cutoffs are calibrated to bound the false rejection rate.

Each rule is a score where higher means lower quality. Set the cutoff of each of the r rules to the m-th
highest score among the n good documents of a labelled holdout. If the holdout is a random sample, the
probability that the rules together reject more than a fraction `risk` of all good documents is at most

    P(Binomial(n, risk) < r * m)

for any score distribution (Wilks 1941, Tukey 1947). `calibrate_cutoffs` takes the largest m for which
this is within the significance level divided by the number of strata (Bonferroni correction), so the
guarantee holds for all rules and strata simultaneously. It also holds for any looser cutoff, and the
holdout's bad documents are used to select among those.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import double, sql_list, named_exprs
from daybook.llm.documents import (
    TEXT,
    WORD_PATTERN,
    pack_input_columns,
    let,
    unpack_input_columns,
)
from daybook.llm.execution import lookup_join, materialize

MAX_FALSE_REJECTION_RATE = 0.05
CONFIDENCE = 0.95

# A cutoff must reject more than this many bad documents for each good document it rejects.
COST_OF_FALSE_REJECTION = 4

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_worded_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}

# Scores are rounded up into log-scale bins, so a stratum's histogram stays small regardless of label count.
_LEVELS_PER_E_FOLD = 1000

_POSITION_BITS = 30


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules, computed over the full text without a shuffle.

    Words are delimited by ASCII whitespace. `word_chars` counts their code points and `n_symbols` counts the
    characters `#*$%&|<>`. `n_worded_lines` counts lines containing a word, of which `n_dup_lines` duplicate an
    earlier line. `n_repeat_words` counts words covered by a repeated word trigram. `base_failed` flags text
    that is too short or too repetitive for any stratum. Null or empty text gets zero counts and fails.
    """
    tokenized = pack_input_columns(docs, text=TEXT).select(
        "*",
        *named_exprs(
            words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
            lines=f"filter(split(text, '\\n'), x -> x RLIKE {WORD_PATTERN})",
        ),
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_worded_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) < 4, 0, {_repeated_words_sql()})",
    }
    return unpack_input_columns(
        tokenized.select(
            "carried",
            *named_exprs(
                **{name: f"bigint({expr})" for name, expr in count_exprs.items()}
            ),
        ),
        **{name: name for name in count_exprs},
        base_failed=f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = MAX_FALSE_REJECTION_RATE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Return the `cutoff` per `stratum` and `rule`, with the holdout counts `n_good`, `good_lost` and `bad_caught`.

    The holdout consists of documents that pass the base rules and have a `quality` label (1 for good, 0 for
    bad). Null and conflicting labels are dropped, and duplicate labels count once. Null is treated as its own
    stratum. A rule gets no cutoff if there are too few labelled good documents for the guarantee, or if it
    would reject too few bad ones.
    """
    if not (0 < risk < 1 and 0 < confidence < 1):
        raise ValueError("risk and confidence must lie between 0 and 1")
    histogram = materialize(
        _build_score_histogram(signals, labels, stratum), "quality_scores"
    )
    sample_sizes = (
        histogram.where(f"rule = '{next(iter(RULES))}'")
        .groupBy("stratum")
        .agg(*named_exprs(n_good="sum(good)"))
    )
    allowances = compute_binomial_allowances(
        sample_sizes, risk, (1 - confidence) / max(sample_sizes.count(), 1)
    )

    descending_window = "PARTITION BY stratum, rule ORDER BY level DESC"
    preceding_window = (
        f"{descending_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    candidate_columns = named_exprs(
        good_lost=f"sum(good) OVER ({preceding_window})",
        bad_caught=f"sum(bad) OVER ({preceding_window})",
        cutoff=f"expm1((level + lag(level) OVER ({descending_window}) - 1) / {2 * _LEVELS_PER_E_FOLD})",
    )
    gain = f"bad_caught - {COST_OF_FALSE_REJECTION} * good_lost"
    return (
        histogram.select("stratum", "rule", *candidate_columns)
        .join(allowances, "stratum")
        .where(f"{len(RULES)} * (good_lost + 1) - 1 <= allowance AND {gain} > 0")
        .groupBy("stratum", "rule")
        .agg(
            *named_exprs(
                best=f"max(struct({gain} AS gain, cutoff, n_good, good_lost, bad_caught))"
            )
        )
        .selectExpr(
            "stratum[0] AS stratum",
            "rule",
            "best.cutoff",
            "best.n_good",
            "best.good_lost",
            "best.bad_caught",
        )
    )


def apply_quality_rules(
    signals: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add `failed_rules` (rules scoring above the stratum's cutoff) and `kept` (no rule or base rule failed).

    A score equal to its cutoff passes. Only the base rules apply to a stratum without cutoffs.
    """
    cutoff_columns = named_exprs(
        **{rule: f"max(IF(rule = '{rule}', cutoff, NULL))" for rule in RULES}
    )
    stratum_cutoffs = materialize(
        cutoffs.groupBy(_null_safe_join_key("stratum")).agg(*cutoff_columns),
        "quality_cutoffs",
    )
    scored = pack_input_columns(signals, scores=_rule_scores_sql()).select(
        "*", _null_safe_join_key(F.col("carried")[stratum])
    )
    rule_checks = sql_list(
        f"IF(scores.{rule} > {rule}, '{rule}', NULL)" for rule in RULES
    )
    return unpack_input_columns(
        scored.join(stratum_cutoffs, "stratum", "left").select(
            "carried", *named_exprs(failed=f"array_compact(array({rule_checks}))")
        ),
        failed_rules="failed",
        kept="NOT carried.base_failed AND size(failed) = 0",
    )


def evaluate_quality(
    signals: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: float = MAX_FALSE_REJECTION_RATE,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Calibrate cutoffs on the labelled rows of `with_quality_signals` and apply them to all rows.

    The input is materialized so that signals are computed only once; drop unneeded columns first. Duplicate
    rows and rows with a null id are evaluated like any other, and empty input gives an empty result.
    """
    materialized = materialize(signals, "quality_signals")
    return apply_quality_rules(
        materialized,
        calibrate_cutoffs(materialized, labels, stratum, risk, confidence),
        stratum,
    )


def compute_binomial_allowances(
    sample_sizes: DataFrame, risk: float, alpha: float
) -> DataFrame:
    """Return the largest `allowance` k with P(Binomial(`n_good`, risk) <= k) <= alpha per `stratum`, if any.

    Each PMF term is derived from the previous one by their ratio. The omitted terms, more than twelve
    standard deviations from the mean, sum to less than double precision can resolve.
    """
    mean = f"n_good * {double(risk)}"
    margin = f"(12 * sqrt(n_good * {double(risk * (1 - risk))}) + 40)"
    k_values = f"sequence(greatest(floor({mean} - {margin}), 0), least(ceil({mean} + {margin}), n_good))"
    log_ratio = f"IF(k = 0, 0, ln((n_good - k + 1) / k * {double(risk / (1 - risk))}))"
    cumulative_window = (
        "OVER (PARTITION BY stratum ORDER BY k ROWS UNBOUNDED PRECEDING)"
    )
    return (
        sample_sizes.select("stratum", "n_good", *named_exprs(k=f"explode({k_values})"))
        .select("*", *named_exprs(log_term=f"sum({log_ratio}) {cumulative_window}"))
        .select(
            "*",
            *named_exprs(
                term="exp(log_term - max(log_term) OVER (PARTITION BY stratum))"
            ),
        )
        .select(
            "*",
            *named_exprs(
                tail=f"sum(term) {cumulative_window} / sum(term) OVER (PARTITION BY stratum)"
            ),
        )
        .where(f"tail <= {double(alpha)}")
        .groupBy("stratum", "n_good")
        .agg(*named_exprs(allowance="max(k)"))
    )


def _build_score_histogram(
    signals: DataFrame, labels: DataFrame, stratum: str
) -> DataFrame:
    """Count the `good` and `bad` labelled documents per stratum, rule and score level."""
    consistent_labels = (
        labels.groupBy("doc_id")
        .agg(*named_exprs(quality="min(int(quality))", highest="max(int(quality))"))
        .where("quality = highest")
    )
    levels = sql_list(
        f"'{rule}', ceil({_LEVELS_PER_E_FOLD} * log1p(scores.{rule}))" for rule in RULES
    )
    scored = signals.where("NOT base_failed").select(
        "doc_id", _null_safe_join_key(stratum), *named_exprs(scores=_rule_scores_sql())
    )
    return (
        lookup_join(scored, consistent_labels, "doc_id")
        .distinct()
        .selectExpr(
            "stratum", "quality", f"stack({len(RULES)}, {levels}) AS (rule, level)"
        )
        .groupBy("stratum", "rule", "level")
        .agg(*named_exprs(good="count_if(quality = 1)", bad="count_if(quality = 0)"))
    )


def _null_safe_join_key(stratum: Column | str) -> Column:
    """Wrap the stratum in an array so that null values match in an equi-join."""
    return F.array(stratum).alias("stratum")


def _rule_scores_sql() -> str:
    return f"struct({sql_list(f'{score} AS {rule}' for rule, score in RULES.items())})"


def _repeated_words_sql() -> str:
    """Build SQL that counts the words covered by a repeated trigram.

    Trigrams are sorted by a short hash packed with their position. Words are compared only when hashes match.
    """

    def adjacent_duplicates_sql(entries: str, key_template: str) -> str:
        key, prev_key, next_key = (
            key_template.format(entry)
            for entry in ("x", f"get({entries}, i - 1)", f"get({entries}, i + 1)")
        )
        return f"filter({entries}, (x, i) -> {key} = {prev_key} OR {key} = {next_key})"

    trigram = "words[i], words[i + 1], words[i + 2]"
    packed = f"shiftleft(xxhash64({trigram}), {_POSITION_BITS}) | i"
    positions = f"transform(tied, x -> int(x & {2**_POSITION_BITS - 1}))"
    return let(
        "size(array_distinct(flatten(transform(repeated, x -> array(x.i, x.i + 1, x.i + 2)))))",
        hashed=f"sort_array(transform(sequence(0, size(words) - 3), i -> {packed}))",
        tied=adjacent_duplicates_sql("hashed", f"shiftright({{}}, {_POSITION_BITS})"),
        spelled=f"sort_array(transform({positions}, i -> named_struct('words', concat_ws(' ', {trigram}), 'i', i)))",
        repeated=adjacent_duplicates_sql("spelled", "{}.words"),
    )
