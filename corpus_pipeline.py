"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. Every stage except the last preserves its input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import read_corpus_table
from trendlens.llm.decontamination import LeakDetector
from trendlens.llm.jaccard import JaccardJoin
from trendlens.llm.packing import assemble_sequences, pack_pieces
from trendlens.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_LENGTH
from trendlens.llm.stages import run_stages
from trendlens.llm.substrings import deduplicate_substrings
from trendlens.llm.tokenizing import tokenize_into_pieces, get_tokenizer_path
from trendlens.llm.toxicity import ToxicityModel
from trendlens.session import build_session
from trendlens.workspace import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled ones. Null and empty texts are kept."""
    return ToxicityModel.train(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Texts without words are all kept."""
    return JaccardJoin(shingle_words=5, threshold=0.8).keep_one_per_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document and update ``n_chars``.

    Documents that lose all their words are dropped. Those that lose none, or have none, are unchanged.
    """
    deduped_df = deduplicate_substrings(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row"))
    )
    is_unchanged, row = F.col("n_removed") == 0, F.col("row")
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.when(is_unchanged, row["n_chars"]).otherwise(F.length("text"))
        )
    filtered_df = deduped_df.where(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(
        *(
            F.col(name) if name == "text" else row[name].alias(name)
            for name in docs.columns
        )
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return LeakDetector().keep_clean(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ids and sequence position. Null or empty text yields one end token."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(), SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory."""
    return spark.read.parquet(
        run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "corpus"))[-1].output
    )


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the training sequences for a corpus and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work-dir",
        help="keeps each stage's result; give it again to resume a run that stopped",
    )
    args = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session()
    stage_results = run_stages(
        spark, STAGES, args.data_dir, args.work_dir or new_scratch_path(spark, "corpus")
    )
    assemble_sequences(spark.read.parquet(stage_results[-1].output)).write.parquet(
        args.output
    )
    for stage in stage_results:
        print(f"{stage.name}: {stage.rows} rows")


if __name__ == "__main__":
    main()
