import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    make_documents_df,
    split_lowercase_words,
    generate_words,
    with_conflicting_columns,
)
from trendlens.llm.jaccard import JaccardJoin, with_link_counts


def make_shingles(text: str | None, length: int) -> frozenset:
    words = split_lowercase_words(text)
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold: float
) -> set[tuple[int, int]]:
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in enumerate(shingle_sets)
            if shingles
        ],
        2,
    )
    return {
        (a, b)
        for (a, x), (b, y) in pairs
        if len(x & y) >= Fraction(str(threshold)) * len(x | y)
    }


def corpus(seed: int) -> list[str | None]:
    """Generate a large cluster near the threshold, a sliding-window chain, small-vocabulary texts and edge cases."""
    rng = random.Random(seed)
    base_words = generate_words(rng, 150)
    chain_words = generate_words(rng, 400)
    texts = [edited(rng, base_words, rng.randrange(1, 6)) for _ in range(90)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 4)]
    texts += [
        generate_words(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(90)
    ]
    texts = [" ".join(words) for words in texts + texts[:20]] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.9), (5, 0.8)])
def test_groups_match_brute_force(spark, length, threshold):
    texts = corpus(length)
    shingle_sets = [make_shingles(text, length) for text in texts]
    components = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(shingle_sets, threshold):
        low, high = sorted((components[a], components[b]))
        components = [
            low if component == high else component for component in components
        ]
    groups = JaccardJoin(length, threshold, tile_size=16, shard_bytes=50_000).groups(
        documents(spark, texts)
    )
    assert sorted(groups.collect()) == list(
        zip(range(len(texts)), map(len, shingle_sets), components)
    )


def test_class_pairs_cover_each_link_exactly_once(spark):
    texts = corpus(0)
    shingle_sets = [make_shingles(text, 4) for text in texts]
    pairs, members = JaccardJoin(4, 0.75, tile_size=16).links(documents(spark, texts))
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert [row.class_id for row in sorted(members.collect())] == class_ids
    expected = [
        (a, b)
        for a, b in sorted(brute_force_similar_pairs(shingle_sets, 0.75))
        if a in class_ids and b in class_ids
    ]
    assert sorted(pairs.collect()) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in expected
    ]
    degrees = Counter(
        doc_id
        for link in brute_force_similar_pairs(shingle_sets, 0.75)
        for doc_id in link
    )
    link_counts_df = with_link_counts(pairs, members).select("doc_id", "n_links")
    assert sorted(link_counts_df.collect()) == [
        (doc_id, degrees[doc_id]) for doc_id in range(len(texts))
    ]


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "A B C D E"),
        (3, "a b c x"),
        (None, "a b c d"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "row",
        "content",
        "place",
        "component_id",
        "shard",
    )
    deduped_df = JaccardJoin(shingle_words=1, threshold=0.8).keep_one_per_group(docs)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        4,
        5,
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []
