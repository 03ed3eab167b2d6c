from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from daybook.llm import quality
from daybook.llm.jobs import quality_verdicts
from tests.llm.corpora import create_documents_df, collect_row_counts, split_words

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_random_signals(spark, strata: int, each: int):
    """Generate quality signals with `each` rows per stratum and alternating bad and good labels.

    Bad documents have more symbols on average, but the two distributions overlap widely.
    """
    symbol_count_expr = (
        "pmod(xxhash64(id), 1000) + IF(id % 2 = 0, pmod(xxhash64(id, 1), 2000), 0)"
    )
    return spark.range(strata * each).selectExpr(
        "id AS doc_id",
        "int(id % 2) AS quality",
        f"nullif(id DIV {each}, 0) AS lang",
        "1000L AS n_words",
        "5000L AS word_chars",
        f"(1 + id DIV {each}) * ({symbol_count_expr}) AS n_symbols",
        "10L AS n_worded_lines",
        "0L AS n_dup_lines",
        "0L AS n_repeat_words",
        "false AS base_failed",
    )


def test_signals_match_reference_and_only_base_rules_apply_without_labels(spark, rows):
    texts = ["a a a a", "a b c\n\n \n \na b c\na b c \n#*$%&|<>!", "a b c", "😀 " * 60]
    rows = [*rows, *enumerate(texts, start=900)]
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    verdicts_df = quality.evaluate_quality(
        quality.with_quality_signals(create_documents_df(spark, rows)),
        labels_df,
        stratum="key",
    )
    expected = Counter(
        (
            doc_id,
            *compute_expected_signals(text),
            not compute_expected_signals(text)[-1],
        )
        for doc_id, text in rows
    )
    assert (
        collect_row_counts(verdicts_df, "doc_id", *SIGNAL_COLUMNS, "kept") == expected
    )


def test_allowances_match_exact_binomial_tail(spark):
    expected = {}
    for size in (0, 1, 89, 90, 200, 3000):
        tails = accumulate(comb(size, k) * 19 ** (size - k) for k in range(size + 1))
        expected[size] = (
            sum(Fraction(tail, 20**size) <= Fraction(1, 100) for tail in tails) - 1
        )
    sizes_df = spark.createDataFrame(
        [(size, size) for size in expected], "stratum long, n_good long"
    )
    actual = (
        quality.compute_binomial_allowances(sizes_df, 0.05, 0.01)
        .select("stratum", "allowance")
        .collect()
    )
    assert dict(actual) == {
        size: allowance for size, allowance in expected.items() if allowance >= 0
    }


def test_holdout_false_rejection_rate_is_within_risk_bound_per_stratum(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "COST_OF_FALSE_REJECTION", 0)
    signals_df = generate_random_signals(spark, strata=12, each=12_000)
    labels_df = signals_df.where("doc_id % 12000 < IF(lang = 11, 100, 3000)").select(
        "doc_id", "quality"
    )
    holdout_df = quality.evaluate_quality(signals_df, labels_df, risk=0.1).where(
        "doc_id % 12000 >= 3000"
    )
    rates_df = (
        holdout_df.selectExpr("lang", "quality", "int(NOT kept) AS rejected")
        .groupBy("lang", "quality")
        .avg("rejected")
    )
    rejection_rates = {(lang, label): rate for lang, label, rate in rates_df.collect()}
    for lang in (None, *range(1, 11)):
        assert 0 < rejection_rates[lang, 1] < 0.1 / 3
        assert rejection_rates[lang, 0] > 0.7
    assert rejection_rates[11, 0] == rejection_rates[11, 1] == 0


def test_calibration_handles_null_duplicate_and_conflicting_labels(spark):
    signals_df = generate_random_signals(spark, strata=1, each=2000)
    invalid_labels_df = spark.createDataFrame(
        [(1, 0), (3, None), (None, 1), (99_999, 1)], "doc_id long, quality int"
    )
    labels_df = signals_df.select("doc_id", "quality")
    (cutoff,) = quality.calibrate_cutoffs(
        signals_df.union(signals_df),
        labels_df.union(labels_df).union(invalid_labels_df),
    ).collect()
    assert (cutoff.stratum, cutoff.rule, cutoff.n_good) == (None, "symbols", 999)


def test_keeps_good_and_rejects_bad_documents_in_sample_corpus(spark, sample_data):
    source = str(sample_data / "sf0.1")
    labelled_df = quality_verdicts(spark, source).join(
        spark.read.parquet(f"{source}/labels.parquet"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.where("NOT base_failed")
        .selectExpr("quality", "int(kept) AS n")
        .groupBy("quality")
        .avg("n")
        .collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.01


def test_empty_input_returns_no_rows(no_docs):
    labels_df = no_docs.selectExpr("doc_id", "1 AS quality")
    assert (
        quality.evaluate_quality(
            quality.with_quality_signals(no_docs), labels_df, stratum="key"
        ).collect()
        == []
    )
