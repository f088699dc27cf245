import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from trendlens.llm.decontamination import LeakDetector
from trendlens.llm.edit_distance import WalkHashes, find_closest_span

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distance(item: list, text: list, anywhere: bool) -> int:
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
def test_closest_span_matches_reference_edit_distance(item, text):
    min_distance = reference_edit_distance(item, text, anywhere=True)
    span = find_closest_span(item, text, len(item) // 2)
    assert (span is None) == (min_distance > len(item) // 2)
    if span:
        assert (
            span[0]
            == min_distance
            == reference_edit_distance(item, text[span[1] : span[2]], anywhere=False)
        )


def test_random_walks_resynchronize_after_deletion():
    rng = np.random.default_rng(0)
    words = rng.integers(1, 2**64, size=201, dtype=np.uint64)
    embeddings = WalkHashes.random(200, walks=100, random=rng).embed(
        np.array([words[:-1], words[1:]])
    )
    assert np.median((embeddings[:, :, 0] != embeddings[:, :, 1]).sum(axis=0)) < 10


def test_meets_target_recall_at_edit_limit_without_false_positives(spark):
    rng = random.Random(0)
    items = [generate_words(rng, rng.randrange(8, 70), 400) for _ in range(60)]
    injections = [(i % 60, 0.2 if i < 400 else 0.5) for i in range(480)]
    texts = [
        generate_words(rng, rng.randrange(20), 400)
        + edited(rng, items[item], int(edit_ratio * len(items[item])))
        + generate_words(rng, rng.randrange(20), 400)
        for item, edit_ratio in injections
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA
    )
    rows = (
        LeakDetector()
        .find(documents(spark, [" ".join(words) for words in texts]), benchmark)
        .collect()
    )
    actual = {
        (row.doc_id, leak.item_id, leak.distance) for row in rows for leak in row.leaks
    }
    candidates = (
        (doc, item, reference_edit_distance(items[item], texts[doc], True))
        for doc, (item, _) in enumerate(injections)
    )
    expected = {leak for leak in candidates if leak[2] <= 0.2 * len(items[leak[1]])}
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 380


def test_locates_exact_matches_regardless_of_case_and_block(spark):
    rng = random.Random(1)
    long_item = " ".join(generate_words(rng, 500))
    filler = " ".join(generate_words(rng, 40_000))
    items = [(1, "What is the size of Ünï, then?")] * 2 + [
        (2, long_item),
        (None, "lone"),
        (4, None),
        (5, "?!"),
    ]
    texts = [
        f"{filler} WHAT is the\nsize of Ünï then",
        f"{filler} {long_item} {filler}",
        "é lone",
        filler,
    ]
    detector = LeakDetector(block_bytes=2000)
    rows = sorted(
        detector.find(
            documents(spark, texts), spark.createDataFrame(items, BENCHMARK_SCHEMA)
        ).collect()
    )
    assert [[leak[:2] for leak in row.leaks] for row in rows] == [
        [(0, 1)],
        [(0, 2)],
        [(0, None)],
        [],
    ]
    assert (
        texts[0][rows[0].leaks[0].start : rows[0].leaks[0].end]
        == "WHAT is the\nsize of Ünï then"
    )


def test_multi_block_matches_single_block_without_materializing_documents(spark):
    rng = random.Random(2)
    items = [(i % 3 or None, " ".join(generate_words(rng, 12))) for i in range(12)]
    combined_text = " ".join(text for _, text in items)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, combined_text, combined_text, items[1][1]]),
        (None, items[2][1]),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "digest", "row", "leak", "leaks"
    )
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    single_block_df, multi_block_df = (
        LeakDetector(block_bytes=size).find(docs, benchmark) for size in (10_000, 400)
    )
    actual = multi_block_df.orderBy("doc_id").collect()
    assert (
        actual == single_block_df.orderBy("doc_id").collect()
        and multi_block_df.columns == docs.columns
    )
    assert [[leak.item_id for leak in row.leaks] for row in actual if row.leaks] == [
        [2],
        *[[None, 1, 2]] * 2,
        [1],
    ]
    assert spark.read.parquet(*multi_block_df.inputFiles()).columns == [
        "digest",
        "leaks",
    ]


def test_ignores_items_split_across_documents_and_preserves_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a b c"), (20, "d e f"), (20, "d e f")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (21, "a b x d e f")]), "leaks", "row"
    )
    benchmark = spark.createDataFrame([(1, "a b c d e f")], BENCHMARK_SCHEMA)
    assert LeakDetector().keep_clean(docs, benchmark).collect() == [
        (*row, "extra", "extra") for row in rows
    ]
    assert LeakDetector().keep_clean(docs, benchmark.limit(0)).count() == len(rows) + 1
    assert LeakDetector().find(documents(spark, []), benchmark).collect() == []
