"""Tests for the corpus queries and pipeline, using generated tables and injected test cases."""

import random
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from trendlens.llm import queries
from trendlens.llm.corpus import stored
from trendlens.llm.tokenizing import get_tokenizer_path
from trendlens.statements import load_statement


def read_column_by_id(data_dir: str, table: str, column: str) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.near_duplicate_groups]
)
def test_query_matches_reference_sql(spark, medium_dir, tmp_path, query):
    generated = pq.read_table(
        f"{medium_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    edge_cases = pa.table(
        {"doc_id": range(-2 * len(EDGE_CASE_TEXTS), 0), "text": EDGE_CASE_TEXTS * 2},
        generated.schema,
    )
    pq.write_table(
        pa.concat_tables([generated, edge_cases]), tmp_path / "documents.parquet"
    )
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(tmp_path / "documents.parquet"))
        assert_same_rows(
            query(spark, str(tmp_path)),
            connection.execute(load_statement(query.__name__)).fetchall(),
        )


def test_nearest_vectors_meet_target_recall(spark, large_dir):
    vectors = read_column_by_id(large_dir, "embeddings", "embedding")
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    expected = set()
    for query_id in ids[ids % 20 == 0]:
        ranked_ids = ids[np.argsort(-matrix @ vectors[query_id])]
        expected |= {
            (query_id, neighbor_id)
            for neighbor_id in ranked_ids[ranked_ids != query_id][:20]
        }
    actual = (
        queries.nearest_vectors(spark, large_dir).select("query_id", "vec_id").collect()
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.94 * len(expected)


def test_toxicity_model_generalizes_to_held_out_labels(spark, large_dir):
    labels = read_column_by_id(large_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, large_dir).where("held_out").collect()
    predicted, toxic = np.array(
        [(row.predicted, labels[row.doc_id]) for row in rows if row.doc_id in labels]
    ).T
    assert predicted[toxic == 1].mean() >= 0.9 and predicted[toxic == 0].mean() <= 0.01


def test_documents_are_contaminated_iff_they_contain_benchmark_items(spark, medium_dir):
    items = read_column_by_id(medium_dir, "benchmark", "text").values()
    texts = read_column_by_id(medium_dir, "documents", "text")
    actual = (
        queries.benchmark_leaks(spark, medium_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(actual) == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }


def test_packed_pieces_match_tokenizer_with_low_padding(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = read_column_by_id(small_dir, "documents", "text")
    ids = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) <= 1.02 * total_tokens / 1024


def test_url_verdicts_cover_all_pages(spark, small_dir):
    verdicts = dict(
        queries.url_verdicts(spark, small_dir).select("page_id", "verdict").collect()
    )
    assert verdicts.keys() == read_column_by_id(small_dir, "pages", "url").keys()
    assert set(verdicts.values()) == {"allow", "block"}


def test_language_model_outperforms_baseline_on_held_out_documents(spark, large_dir):
    held_out_df = queries.language_model_scores(spark, large_dir).where("held_out")
    score, baseline = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > baseline


def write_tables(spark, data_dir, labels: list[tuple], items: list[tuple]) -> None:
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_affects_only_its_injected_cases(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: " ".join(generate_words(rng, 200)) for doc_id in range(60)}
    item, unique_text = (" ".join(generate_words(rng, length)) for length in (30, 150))
    # "zorblat" is a made-up insult.
    toxic_texts = {
        doc_id: f"{texts[doc_id]}. You zorblat!" for doc_id in range(0, 60, 4)
    }
    duplicates = {60: texts[1], 61: texts[2].upper().replace("Ö", "ö") + " more"}
    passage = " ".join(texts[3].split()[50:110])
    texts |= {
        **toxic_texts,
        **duplicates,
        62: f"{passage} {unique_text}",
        63: passage,
        64: f"before {item} after",
    }
    texts |= {
        None: "no id",
        **dict(enumerate(EDGE_CASE_TEXTS[:4] + EDGE_CASE_TEXTS[5:], 70)),
    }
    write_tables(
        spark,
        tmp_path,
        [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(50)],
        [(1, item)],
    )

    docs = make_documents_df(spark, [*texts.items(), (5, texts[5])]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = with_conflicting_columns(
        docs, "row", "shard", "leaks", "n_removed", "toxicity", "length", "odd.name"
    )
    expected_dtypes = docs.dtypes
    dropped_by_stage = [toxic_texts, duplicates, [63], [64]]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        docs = stored(stage(spark, docs, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        texts |= {62: unique_text} if name == "substring_dedup" else {}
        assert docs.dtypes == expected_dtypes
        expected = {
            (doc_id, text, None if text is None else len(text))
            for doc_id, text in texts.items()
        }
        assert {row[:3] for row in docs.collect()} == expected
    first_pieces = (
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
        .where("piece = 0")
        .collect()
    )
    assert (
        len(first_pieces) == len(texts)
        and {piece.doc_id for piece in first_pieces} == texts.keys()
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
