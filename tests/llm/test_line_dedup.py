from collections import Counter, defaultdict

from daybook.llm.line_dedup import drop_shared_lines, build_keep_bitmaps
from tests.llm.corpora import create_documents_df, ascii_lower, collect_row_counts

BOILERPLATE_LINE = "Exactly twenty chars"


def brute_force_line_dedup(rows) -> Counter:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    keep_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    result = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        result[
            doc_id,
            text,
            len(lines),
            len(lines) - len(kept_lines),
            "\n".join(kept_lines),
        ] += 1
    return result


def assert_equals_brute_force(spark, rows) -> None:
    actual = collect_row_counts(
        drop_shared_lines(create_documents_df(spark, rows)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
        "kept_text",
    )
    assert actual == brute_force_line_dedup(rows)


def test_edge_cases_and_lines_at_thresholds(spark, rows):
    boundary_rows = [
        (
            1000 + n,
            f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE[1:]} \n{'é' * 19}\n{'ÉÉé'[n] * 20}\n\x0c{BOILERPLATE_LINE.upper()}",
        )
        for n in range(3)
    ]
    below_threshold_rows = [
        (doc_id, "only two documents have this line\n" * 3)
        for doc_id in (2000, 2000, 2001, None)
    ]
    assert_equals_brute_force(spark, rows + boundary_rows + below_threshold_rows)


def test_frequent_lines_across_many_documents_and_within_two(spark):
    boilerplate_rows = [
        (n, f"own line number {n} of this text\n{BOILERPLATE_LINE}") for n in range(900)
    ]
    assert_equals_brute_force(
        spark,
        boilerplate_rows
        + [(n, "a line that only two texts repeat\n" * 400) for n in (-1, -2)],
    )


def test_bitmap_stores_only_words_with_dropped_lines(spark):
    rows = [
        (0, "\n" * 191 + BOILERPLATE_LINE + "\n" * 5000),
        (1, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
    ]
    bitmaps = (
        build_keep_bitmaps(create_documents_df(spark, rows))
        .select("id_key", "keep")
        .collect()
    )
    assert dict(bitmaps) == {0: [(2, 2**63 - 1)], 1: [(0, -2)]}
    assert_equals_brute_force(spark, rows)


def test_empty_input(spark):
    assert_equals_brute_force(spark, [])
