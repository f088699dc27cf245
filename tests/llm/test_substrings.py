import random

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from trendlens.llm.substrings import deduplicate_substrings


def brute_force_deduplicate(texts: list[str | None], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
        seen.update(ngrams)
    return deduplicated


@pytest.mark.parametrize(
    ("window", "fan_out"), [(1, 1000), (4, 1000), (13, 1000), (13, 3)]
)
def test_deduplication_matches_brute_force(spark, monkeypatch, window, fan_out):
    monkeypatch.setattr("trendlens.llm.packets.FAN_OUT", fan_out)
    rng = random.Random(window)
    passage = generate_words(rng, 60)
    excerpts = [
        passage[start : start + rng.randrange(5, 30)]
        for start in range(40)
        for _ in range(2)
    ]
    texts = [
        " ".join(
            generate_words(rng, rng.randrange(9)) + excerpt + generate_words(rng, 3)
        )
        for excerpt in excerpts
    ]
    texts += [
        " ".join(generate_words(rng, rng.randrange(80), vocabulary=2))
        for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 20_000,
        " ".join(generate_words(rng, 30_000) + passage),
    ] * 2
    rng.shuffle(texts)
    rows = sorted(
        deduplicate_substrings(
            documents(spark, texts), window, shard_bytes=50_000
        ).collect()
    )
    assert [words_of(row.text) for row in rows] == brute_force_deduplicate(
        texts, window
    )
    for row, text in zip(rows, texts):
        assert (
            row.n_words
            == len(words_of(text))
            == len(words_of(row.text)) + row.n_removed
        )
        assert row.n_removed == sum(span.end - span.start for span in row.repeats)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.repeats, row.repeats[1:])
        )
        assert row.n_removed or row.text == text


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    docs_df = documents(spark, ["a b c d", "d e f", "x\n\ny a b c d e f\tz\n", "A b c"])
    rows = sorted(deduplicate_substrings(docs_df, window=3).collect())
    assert [row.text for row in rows] == ["a b c d", "d e f", "x\n\ny z\n", "A b c"]
    assert rows[2].repeats == [(2, 8, 0)]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(1, "a b c")] * 2 + [(None, "a b c d")]),
        "shard",
        "others",
        "N_WORDS",
    )
    deduplicated_df = (
        deduplicate_substrings(docs_df, window=3).orderBy("doc_id").drop("repeats")
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "shard",
        "others",
        "text",
        "n_words",
        "n_removed",
    ]
    assert (
        deduplicated_df.collect()
        == [(None, "extra", "extra", "d", 4, 3)]
        + [(1, "extra", "extra", "a b c", 3, 0)] * 2
    )


def test_empty_input(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark):
    deduplicated_df = deduplicate_substrings(documents(spark, ["a b c"] * 3), window=3)
    deduplicated_df.collect()
    assert (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
