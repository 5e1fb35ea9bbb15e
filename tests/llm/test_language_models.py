import math
import random
from collections import Counter

import numpy as np
import pytest

from sunledger.llm.bloom import BloomFilterArray, LogFrequencyCode
from sunledger.llm.census import Census
from sunledger.llm.corpus import Corpus
from sunledger.llm.language_models import BloomModel, NgramConfig, UnigramModel
from tests.llm.corpora import lower_ascii, make_edge_case_rows, table, words_of

END_TOKEN = ""


def tokenize_text(text):
    return [*words_of(lower_ascii(text)), END_TOKEN]


def generate_markov_text(seed):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, word_id = random.Random(seed), 0
    return " ".join(
        f"w{(word_id := (7 * word_id + rng.randrange(3)) % 100)}" for _ in range(80)
    )


def compute_reference_scores(train_texts, texts, config):
    counts = Counter()
    for text in train_texts:
        padded = [END_TOKEN, *tokenize_text(text)]
        counts.update(
            (n, *padded[max(end - n, 0) : end])
            for end in range(2, len(padded) + 1)
            for n in (1, 2, 3)
        )
    unigram_counts = [count for ngram, count in counts.items() if ngram[0] == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
    for text in texts:
        padded, score = [END_TOKEN, *tokenize_text(text)], 0
        for end in range(2, len(padded) + 1):
            probability = (counts[1, padded[end - 1]] + 0.1) / smoothed_total
            for n, weight in enumerate(config.weights, 2):
                ngram = padded[max(end - n, 0) : end]
                context_count = counts[len(ngram) - 1, *ngram[:-1]]
                if context_count >= (1 if len(ngram) == 2 else config.min_count):
                    interpolation_weight = (
                        weight * context_count / (context_count + config.half_trust)
                    )
                    count = counts[n, *ngram] * (counts[n, *ngram] >= config.min_count)
                    probability = (
                        interpolation_weight * count / context_count
                        + (1 - interpolation_weight) * probability
                    )
            score += math.log10(probability)
        yield score


def test_bloom_filter_never_underestimates_and_rarely_overestimates_levels():
    codec = LogFrequencyCode()
    rng = np.random.default_rng(0)
    keys = np.arange(50_000, dtype=np.uint32)
    counts = rng.zipf(1.7, 50_000)
    min_levels = np.ones(50_000, np.uint8)
    levels = codec.levels_of(counts)
    filters = BloomFilterArray([codec.build(keys, levels, min_levels)])
    filter_indices = np.zeros(50_000, int)
    estimated_levels = codec.probe(filters, filter_indices, keys, min_levels)
    assert (estimated_levels >= levels).all() and np.mean(
        estimated_levels > levels
    ) < 0.02
    assert (
        np.mean(codec.probe(filters, filter_indices, keys + 50_000, min_levels) > 0)
        < 0.02
    )
    assert (
        np.abs(np.log(codec.counts_of(levels) / counts)).max()
        <= math.log(codec.base) / 2
    )


def test_unigram_scores_are_exact(spark, many_buckets):
    train_rows = make_edge_case_rows()[2:]
    rows = [*make_edge_case_rows(), (1, "unseen One one")]
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter(
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            round(
                sum(
                    math.log10((count + 0.1) / smoothed_total) for count in token_counts
                ),
                3,
            ),
        )
        for doc_id, token_counts in (
            (doc_id, [counts[token] for token in tokenize_text(text)])
            for doc_id, text in rows
        )
    )
    model = UnigramModel(table(spark, train_rows))
    scored_rows = model.score(Corpus(table(spark, rows), block_bytes=1000)).collect()
    assert (model.vocabulary.n_tokens, model.vocabulary.n_types) == (
        counts.total(),
        len(counts),
    )
    assert (
        Counter(
            (row.doc_id, row.n_tokens, row.n_known, round(row.score, 3))
            for row in scored_rows
        )
        == expected
    )


@pytest.mark.parametrize(
    "ngrams",
    [NgramConfig(), NgramConfig(min_count=2)],
    ids=["default", "without singletons"],
)
def test_bloom_model_approximates_exact_scores_and_prefers_fluent_text(
    spark, many_buckets, ngrams
):
    train_rows = [
        *((doc_id, generate_markov_text(doc_id)) for doc_id in range(200)),
        *make_edge_case_rows(3000),
    ]
    fluent_text = generate_markov_text("held out")
    texts = [
        fluent_text,
        " ".join(sorted(fluent_text.split())),
        *(text for _, text in make_edge_case_rows(3000)),
    ]
    model = BloomModel(table(spark, train_rows), ngrams)
    corpus = Corpus(table(spark, enumerate(texts)), block_bytes=1000)
    broadcast_scores, sharded_scores = (
        [
            row.score
            for row in model.score(corpus, broadcast_bytes).orderBy("doc_id").collect()
        ]
        for broadcast_bytes in (model.n_bytes, 0)
    )
    exact_scores = list(
        compute_reference_scores([text for _, text in train_rows], texts, ngrams)
    )
    assert broadcast_scores == sharded_scores == pytest.approx(exact_scores, rel=0.05)
    assert broadcast_scores[0] > broadcast_scores[1] / 2


def test_singleton_ngrams_are_counted_by_default(spark):
    text = " ".join(f"w{word_id}" for word_id in range(500))
    documents_df = table(spark, [(1, text)])
    model = BloomModel(documents_df)
    corpus = Corpus(documents_df)
    [exact_score] = compute_reference_scores([text], [text], NgramConfig(min_count=1))
    for broadcast_bytes in (model.n_bytes, 0):
        assert model.score(corpus, broadcast_bytes).first().score == pytest.approx(
            exact_score, rel=0.01
        )


def test_models_trained_on_empty_input_score_zero(spark):
    empty_df = table(spark, [])
    for model in (UnigramModel(empty_df), BloomModel(empty_df)):
        assert [
            row.score
            for row in model.score(Corpus(table(spark, [(None, "a b")]))).collect()
        ] == [0]
        assert model.score(Corpus(empty_df)).collect() == []


def test_sharded_lookups_are_shuffled_in_batches(spark, monkeypatch):
    monkeypatch.setattr("sunledger.llm.census.BUCKET_KEYS", 100)
    documents_df = table(
        spark, [(seed, generate_markov_text(seed)) for seed in range(40)]
    )
    model = BloomModel(documents_df)
    corpus = Corpus(documents_df)
    original_look_up = Census.look_up
    batch_sizes = []

    def look_up_spy(census, requests_df, *args):
        batch_sizes.append(
            sum(len(request["keys"]) for request in requests_df.collect())
        )
        return original_look_up(census, requests_df, *args)

    monkeypatch.setattr(Census, "look_up", look_up_spy)
    assert sorted(model.score(corpus, broadcast_bytes=0).collect()) == sorted(
        model.score(corpus).collect()
    )
    assert max(batch_sizes) < 0.7 * sum(batch_sizes)


@pytest.mark.parametrize("modulus", [1, 3])
def test_model_scores_its_own_corpus_without_reshuffling_ngrams(
    spark, monkeypatch, modulus
):
    monkeypatch.setattr("sunledger.llm.census.BUCKET_KEYS", 2000)
    documents_df = table(spark, make_edge_case_rows(3000))
    train_filter = documents_df.doc_id % modulus != 0
    reference_model = BloomModel(documents_df.filter(train_filter))
    model = BloomModel(documents_df, trains=train_filter)
    expected = sorted(reference_model.score(model.corpus).collect())
    assert (model.vocabulary, model.n_bytes) == (
        reference_model.vocabulary,
        reference_model.n_bytes,
    )
    other_corpus = Corpus(documents_df)
    assert sorted(model.score(other_corpus, broadcast_bytes=0).collect()) == sorted(
        reference_model.score(other_corpus).collect()
    )

    monkeypatch.setattr(
        Census, "ask", lambda *_: pytest.fail("The n-grams were sent again.")
    )
    assert sorted(model.score(model.corpus, broadcast_bytes=0).collect()) == expected
