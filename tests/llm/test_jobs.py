import duckdb
import pytest

import corpus_pipeline
from daybook import specifications
from daybook.llm import execution, jobs
from tests.expected import assert_same_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, collect_row_counts

NATIVE_JOBS = [
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.document_shards,
    jobs.shared_line_removal,
    jobs.exact_duplicate_groups,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda job: job.__name__)
def test_native_job_runs_in_jvm_and_matches_reference_sql(
    job, spark, sample_data, monkeypatch
):
    written_dfs = []
    original_write = execution.write_parquet
    monkeypatch.setattr(
        execution,
        "write_parquet",
        lambda df, *args, **kwargs: (
            written_dfs.append(df),
            original_write(df, *args, **kwargs),
        ),
    )
    result_df = job(spark, str(sample_data / "sf0.01"))
    for df in (*written_dfs, result_df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not [
            operator
            for operator in (
                "Python",
                "Arrow",
                "Pandas",
                "RDD",
                "Cartesian",
                "NestedLoop",
            )
            if operator in plan
        ]
    if job.__name__ in specifications.names():
        database = duckdb.connect()
        for name in ("documents", "pages"):
            database.read_parquet(
                str(sample_data / "sf0.01" / f"{name}.parquet")
            ).create_view(name)
        assert_same_rows(
            result_df,
            database.sql(
                specifications.build_standalone_sql(job.__name__)
            ).to_arrow_table(),
        )


def run_pipeline_stages(spark, docs_df, sample_data, work_dir) -> list:
    """Run the pipeline and return the input documents followed by each stage's output."""
    docs_df.write.parquet(f"{work_dir}/documents.parquet")
    spark.read.parquet(str(sample_data / "sf0.01" / "labels.parquet")).write.parquet(
        f"{work_dir}/labels.parquet"
    )
    corpus_pipeline.run(spark, str(work_dir), f"{work_dir}/stages")
    paths = [
        "documents.parquet",
        *(f"stages/{name}" for name, _ in corpus_pipeline.STAGES),
    ]
    return [spark.read.parquet(f"{work_dir}/{path}") for path in paths]


def test_each_pipeline_stage_transforms_its_input(spark, docs, sample_data, tmp_path):
    sample_df = spark.read.parquet(str(sample_data / "sf0.01" / "documents.parquet"))
    input_df = sample_df.unionByName(docs, allowMissingColumns=True).selectExpr(
        *sample_df.columns,
        *(
            f"'mine' AS `{name}`"
            for name in (*CONFLICTING_COLUMNS, "kept", "kept_text", "others")
        ),
    )
    *stage_dfs, packed_df = run_pipeline_stages(spark, input_df, sample_data, tmp_path)
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs)
    raw, filtered, line_deduped, doc_deduped, passage_deduped = (
        collect_row_counts(df, "doc_id", "text", "n_chars", "kept", "kept_text")
        for df in stage_dfs
    )

    def get_sorted_ids(row_counts):
        return sorted(str(row[0]) for row in row_counts.elements())

    def count_chars(row_counts):
        return sum(len(row[1]) for row in row_counts.elements())

    assert filtered < raw and filtered.total() > 0.75 * raw.total()
    assert get_sorted_ids(line_deduped) == get_sorted_ids(filtered) and count_chars(
        line_deduped
    ) < count_chars(filtered)
    texts = [row[1] for row in doc_deduped.elements() if row[1].strip()]
    assert doc_deduped < line_deduped and len(set(texts)) == len(texts)
    assert get_sorted_ids(passage_deduped) == get_sorted_ids(
        doc_deduped
    ) and count_chars(passage_deduped) < count_chars(doc_deduped)
    assert all(row[2:] == (len(row[1]), "mine", "mine") for row in passage_deduped)
    assert sorted(
        str(row.doc_id) for row in packed_df.where("piece = 0").collect()
    ) == get_sorted_ids(passage_deduped)


def test_pipeline_handles_empty_input(spark, no_docs, sample_data, tmp_path):
    assert (
        run_pipeline_stages(
            spark, no_docs.selectExpr("*", "'en' AS lang"), sample_data, tmp_path
        )[-1].collect()
        == []
    )
