"""Run corpus stages sequentially, with checkpoints so an interrupted run resumes after its last completed stage."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from trendlens.llm.corpus import corpus_table_path, releasing_shuffles
from trendlens.sources import files

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class CompletedStage:
    """Metadata for a completed stage: its name, source and output Parquet paths, and output row count."""

    name: str
    source: str
    output: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> list[CompletedStage]:
    """Run the named ``stages`` on the ``documents`` table in ``data_dir``, feeding each output to the next stage.

    Each attempt writes to a new directory under ``work_dir`` and is committed only once a manifest references it.
    Stages that already have a manifest are skipped. Inputs are identified by path, so changed documents or
    settings require a new ``work_dir``. Raises ``ValueError`` if ``work_dir`` holds results for another input.
    """
    source_path = files.qualify_path(spark, corpus_table_path(data_dir, "documents"))
    completed_stages = []
    for name, stage in stages:
        manifest_path = f"{work_dir}/{name}.json"
        if not files.exists(spark, manifest_path):
            output_path = files.qualify_path(
                spark, f"{work_dir}/{name}-{uuid.uuid4().hex}"
            )
            result = stage(spark, spark.read.parquet(source_path), data_dir)
            with releasing_shuffles(spark):
                result.write.parquet(output_path)
            manifest = CompletedStage(
                name, source_path, output_path, spark.read.parquet(output_path).count()
            )
            files.create_text(spark, manifest_path, json.dumps(asdict(manifest)))
        completed = CompletedStage(**json.loads(files.read_text(spark, manifest_path)))
        if completed.source != source_path:
            raise ValueError(
                f"In {work_dir}, the stage {name} was run on {completed.source} and not on {source_path}"
            )
        log.info(
            "The stage %s gave %d rows in %s", name, completed.rows, completed.output
        )
        completed_stages.append(completed)
        source_path = completed.output
    return completed_stages
