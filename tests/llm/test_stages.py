import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.texts import documents
from trendlens.llm.stages import run_stages


def make_filter_stage(condition: str, calls: list[str]):
    def stage(spark, docs_df, data_dir):
        calls.append(condition)
        return docs_df.where(condition)

    return stage


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    documents(spark, ["text"] * 12).write.parquet(f"{tmp_path}/documents.parquet")
    calls = []
    dirs = (str(tmp_path), f"{tmp_path}/work")
    even_stage = make_filter_stage("doc_id % 2 = 0", calls)
    failing_stage = make_filter_stage("assert_true(doc_id < 8, 'stopped') IS NULL", [])
    with pytest.raises(Exception, match="stopped"):
        run_stages(spark, [("even", even_stage), ("large", failing_stage)], *dirs)

    stages = [("even", even_stage), ("large", make_filter_stage("doc_id > 6", calls))]
    completed = run_stages(spark, stages, *dirs)
    assert [(stage.name, stage.rows) for stage in completed] == [
        ("even", 6),
        ("large", 2),
    ]
    assert sorted(spark.read.parquet(completed[-1].output).collect()) == [
        (8, "text"),
        (10, "text"),
    ]
    assert run_stages(spark, stages, *dirs) == completed
    assert calls == ["doc_id % 2 = 0", "doc_id > 6"]


def test_rejects_checkpoints_from_different_input(spark, tmp_path):
    for corpus in ("first", "second"):
        documents(spark, [corpus]).write.parquet(
            f"{tmp_path}/{corpus}/documents.parquet"
        )
    stages = [("all", make_filter_stage("true", []))]
    run_stages(spark, stages, f"{tmp_path}/first", f"{tmp_path}/work")
    with pytest.raises(ValueError, match="was run on"):
        run_stages(spark, stages, f"{tmp_path}/second", f"{tmp_path}/work")


def test_cli_packs_every_chunk_into_a_sequence(spark, small_dir, tmp_path, capsys):
    corpus_pipeline.main(
        [small_dir, f"{tmp_path}/sequences", "--work-dir", f"{tmp_path}/work"]
    )
    row_counts = dict(
        line.removesuffix(" rows").split(": ")
        for line in capsys.readouterr().out.splitlines()
    )
    assert list(row_counts) == [name for name, _ in corpus_pipeline.STAGES]
    chunks_df = spark.read.parquet(f"{tmp_path}/sequences").select(F.explode("doc_ids"))
    assert (chunks_df.count(), chunks_df.distinct().count()) == (
        int(row_counts["best_fit_packing"]),
        int(row_counts["decontamination"]),
    )
