import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from trendlens.llm import tokenizing
from trendlens.llm.bin_plans import (
    BinGroup,
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from trendlens.llm.packing import assemble_sequences, pack_pieces
from trendlens.llm.tokenizing import (
    CachingEncoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)

FRAGMENTS = [
    *"aZ9 \n\t.,!'é×\u0301\u00a0\u0085\u2003語😀",
    "'s",
    "  ",
    " the",
    "<|endoftext|>",
]


def brute_force_min_bins(items: list[int], capacity: int) -> int:
    packings = {()}
    for item in sorted(items, reverse=True):
        packings = {
            tuple(sorted([*bins[:index], load + item, *bins[index + 1 :]]))
            for bins in packings
            for index, load in enumerate([*bins, 0])
            if load + item <= capacity
        }
    return min(map(len, packings))


def expand_bins(plan: list[BinGroup]) -> list[tuple[int, ...]]:
    return [group.lengths for group in plan for _ in range(group.count)]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(1, 30) | st.integers(7, 16), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining = reduce_by_dominance(Counter(items), 30)
    assert len(expand_bins(fixed_bins)) + brute_force_min_bins(
        list(Counter(remaining).elements()), 30
    ) == brute_force_min_bins(items, 30)
    plan = expand_bins(plan_bins(Counter(items), 30))
    assert sorted(sum(plan, ())) == sorted(items) and all(
        sum(lengths) <= 30 for lengths in plan
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_best_fit_on_histogram_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 20), default=0)
        loads = [*(Counter(loads) - Counter([best_load])).elements(), best_load + item]
    assert sorted(
        map(sum, expand_bins(best_fit_decreasing(Counter(items), 20)))
    ) == sorted(loads)


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    fixed_bins, remaining = reduce_by_dominance(
        {99: 10**9, 70: 2, 30: 2, 50: 1, 26: 1, 22: 1}, 100
    )
    assert (fixed_bins, remaining) == (
        [(10**9, (99,)), (2, (70, 30)), (1, (50, 26, 22))],
        {},
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(0)
    encoder = CachingEncoder(tokenizer)
    for _ in range(60):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(50)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    texts = (
        [" ".join(generate_words(rng, rng.randrange(40))) for _ in range(300)]
        + EDGE_CASE_TEXTS
        + [" a" * 63, " a" * 64]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(
            documents(spark, texts), get_tokenizer_path(), 64, end_id=2
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored_ids = [[] for _ in texts]
    for piece in sorted(packed_df.collect()):
        assert piece.start == len(restored_ids[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 64
        )
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert restored_ids == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    sizes = [len(sequences[sequence_id]) for sequence_id in range(len(sequences))]
    assert max(sizes) <= 64 and sum(sizes) == sum(
        map(len, restored_ids)
    ) > 0.98 * 64 * len(sizes)


def test_handles_duplicate_rows_null_ids_and_invalid_lengths(spark):
    rows = [(1, 0, 2), (1, 0, 2), (None, 0, 4), (2, 0, None), (3, 0, 5)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    packed_df = pack_pieces(
        with_conflicting_columns(pieces, "offset", "row_id", "row"), 4
    ).orderBy("doc_id", "offset")
    assert packed_df.select("sequence_id", "offset").collect() == [
        (0, 0),
        (1, 0),
        (1, 2),
        (None, None),
        (None, None),
    ]
    assert assemble_sequences(packed_df.selectExpr("*", "X'00' AS ids")).count() == 2
    assert (
        tokenize_into_pieces(
            make_documents_df(spark, [(None, None)] * 2), get_tokenizer_path(), 4, 2
        ).count()
        == 2
    )
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), get_tokenizer_path(), 4, 2), 4
        ).collect()
        == []
    )
