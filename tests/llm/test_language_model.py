import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents_df,
    split_lowercase_words,
    with_conflicting_columns,
)
from trendlens.llm.language_model import LanguageModel

START, END = ("start",), ("end",)


class ReferenceKneserNey:
    """Dictionary-based reference implementation that follows the Kneser-Ney definition directly."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.tokens = Counter(
            token for text in texts for token in [*split_lowercase_words(text), END]
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimates = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[length] = (
                    [0, *estimates] if min(estimates) > 0 else self.discounts[length]
                )
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + split_lowercase_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.tokens) + 1)
        next_counts = self.followers.get(ngram[:-1])
        lower_order_prob = self.probability(ngram[1:])
        if not next_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_counts.values())


def generate_markov_texts(seed: int, count: int) -> list[str]:
    """Generate texts in which each word depends on the previous word."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        word_id, words = 1, []
        for _ in range(rng.randrange(30)):
            word_id = (7 * word_id + int(rng.paretovariate(0.8))) % 300
            words.append(rng.choice("wW") + str(word_id))
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(
    ("order", "fan_out"), [(1, 1000), (2, 3), (3, 1000), (4, 1000)]
)
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order, fan_out):
    monkeypatch.setattr("trendlens.llm.packets.FAN_OUT", fan_out)
    train_texts = generate_markov_texts(0, 400) + EDGE_CASE_TEXTS * 2
    texts = (
        train_texts[:30]
        + generate_markov_texts(1, 30)
        + EDGE_CASE_TEXTS
        + ["never seen w1 before"]
    )
    reference = ReferenceKneserNey(train_texts, order)
    for context in [(START,) * (order - 1), reference.ngrams(train_texts[0])[-1][:-1]]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.tokens, "?"]
        ) == pytest.approx(1)

    LanguageModel.train(
        documents(spark, train_texts),
        str(tmp_path / "model"),
        order,
        group_bytes=15_000,
    )
    scored_rows = sorted(
        LanguageModel.load(spark, str(tmp_path / "model"))
        .score(documents(spark, texts))
        .collect()
    )
    total = reference.tokens.total()
    for row, text in zip(scored_rows, texts, strict=True):
        counts = [reference.tokens[ngram[-1]] for ngram in reference.ngrams(text)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        unigram_probs = [
            (count + 0.5) / (total + 0.5 * (len(reference.tokens) + 1))
            for count in counts
        ]
        assert row.unigram_score == pytest.approx(sum(map(math.log10, unigram_probs)))
        assert row.score == pytest.approx(
            sum(math.log10(reference.probability(x)) for x in reference.ngrams(text))
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
    if order > 1:
        held_out = scored_rows[30:60]
        assert sum(row.score for row in held_out) > 0.8 * sum(
            row.unigram_score for row in held_out
        )


def test_model_trained_on_empty_corpus_scores_edge_case_rows(spark, tmp_path):
    model = LanguageModel.train(documents(spark, []), str(tmp_path / "model"))
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "a " * 50_000)] * 2), "score", "target"
    )
    scored_df = model.score(docs).select(
        "doc_id", "target", "n_tokens", "n_known", "train_tokens", "score"
    )
    assert scored_df.collect() == [(None, "extra", 50_001, 0, 0, 0.0)] * 2
    assert model.score(documents(spark, [])).collect() == []


def test_model_works_on_filesystem_readable_only_by_spark(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    model = LanguageModel.train(
        documents(spark, ["a b", "a c"]), "viewfs://models/all/model", order=2
    )
    scored_df = model.score(documents(spark, ["a z"]))
    assert scored_df.select("n_known", "train_tokens").collect() == [(2, 6)]
    assert (
        scored_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("kneser_ney_scores")
        == 1
    )
