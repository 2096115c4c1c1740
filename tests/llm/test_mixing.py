"""Tests for domain posteriors, and for sampling rates against the least-squares optimum."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from reelrate.llm.mixing import (
    draw,
    fit_domain_classifier,
    fit_sampling_rates,
    with_copies,
)
from reelrate.llm.queries import DOMAIN_WEIGHTS, domain_mixture
from reelrate.operators.frames import small_table
from tests.llm.corpus import index_by_id, documents, random_text

WEIGHTS = {"a": 2.0, "b": 1.0, "c": 1.0}


def fitted(spark, **options):
    """Fit sampling rates on mixed-domain documents; return rates, document-by-domain token counts and targets."""
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, 500, 400)
    shares = rng.dirichlet([0.5, 0.3, 0.05], 400)
    rows = list(zip(range(400), tokens.tolist(), shares.tolist()))
    df = small_table(
        spark, rows, "doc_id BIGINT, n_tokens BIGINT, shares ARRAY<DOUBLE>"
    )
    posteriors = df.selectExpr(
        "*",
        "map_from_arrays(array('a', 'b', 'c'), shares) AS posterior",
        "'clash' AS rate",
    )
    rates = (
        fit_sampling_rates(posteriors, WEIGHTS | {"absent": 9.0}, **options)
        .toPandas()
        .sort_values("doc_id")
        .rate.to_numpy()
    )
    targets = options["budget"] * tokens.sum() * np.array([0.5, 0.25, 0.25])
    return rates, tokens[:, None] * shares, targets


def test_feasible_targets_are_met(spark):
    rates, tokens, targets = fitted(spark, budget=0.5, max_rate=6)
    assert rates @ tokens == pytest.approx(targets, rel=0.002)
    assert 0 <= rates.min() and rates.max() <= 6


def test_infeasible_target_yields_constrained_optimum(spark):
    rates, tokens, targets = fitted(spark, budget=0.6, max_rate=1, tolerance=1e-3)
    totals = tokens.sum(axis=0)
    # Compute the optimum independently with coordinate descent, one document at a time.
    optimal = np.zeros(len(rates))
    for i in np.tile(np.flatnonzero(tokens.any(axis=1)), 100):
        step = (
            tokens[i]
            @ ((optimal @ tokens - targets) / totals)
            / (tokens[i] ** 2 @ (1 / totals))
        )
        optimal[i] = min(max(optimal[i] - step, 0), 1)
    error, min_error = (
        np.sqrt((x @ tokens - targets) ** 2 @ (1 / totals) / totals.sum())
        for x in (rates, optimal)
    )
    assert min_error > 0.1 and error == pytest.approx(min_error, abs=1e-3)
    assert 0 <= rates.min() and rates.max() == 1


def test_classifier_handles_null_empty_duplicate_and_very_long_rows(spark):
    rng = random.Random(2)
    text_a = random_text(rng, 60, "ab")
    text_b = random_text(rng, 60, "xy")
    labels = [
        (0, "a"),
        (1, "a"),
        (2, "b"),
        (3, "a"),
        (2, None),
        (None, "b"),
        (2, "unwanted"),
    ]
    train_docs = documents(spark, [text_a, text_a, text_b, None])
    classifier = fit_domain_classifier(
        train_docs, small_table(spark, labels, "doc_id BIGINT, domain STRING"), "abc"
    )
    rows = [
        (1, None),
        (2, " \n"),
        (3, text_b),
        (3, text_b),
        (None, text_a),
        (4, f"{text_a} " * 5000),
        (5, "unseen"),
    ]
    docs = small_table(spark, rows, "doc_id BIGINT, text STRING").selectExpr(
        "*", "1 AS word", "2 AS copies"
    )
    posteriors = index_by_id(classifier.posteriors(docs))
    actual = {
        doc_id: (row.n_tokens, round(row.posterior["a"], 2))
        for doc_id, row in posteriors.items()
    }
    assert actual == {
        1: (0, 0.75),
        2: (0, 0.75),
        3: (60, 0),
        4: (300_000, 1),
        5: (1, 0.75),
    }

    copies = small_table(spark, [(1, 0), (2, 3), (5, 1)], "doc_id BIGINT, copies INT")
    assert Counter(draw(docs, copies).collect()) == {
        (2, " \n", 1, 2): 3,
        (5, "unseen", 1, 2): 1,
    }


def reference_posteriors(train_rows, texts):
    def tokenize(text):
        return [
            word.rstrip(string.punctuation) for word in (text or "").lower().split()
        ]

    doc_counts = Counter(domain for domain, _ in train_rows)
    word_counts = {
        name: Counter(
            word
            for label, text in train_rows
            if label == name
            for word in tokenize(text)
        )
        for name in doc_counts
    }
    vocabulary = set().union(*word_counts.values())
    for words in map(tokenize, texts):
        scores = {}
        for name, counts in word_counts.items():
            smoothed_total = counts.total() + len(vocabulary) / 2
            log_likelihood = sum(
                math.log((counts[word] + 0.5) / smoothed_total)
                for word in words
                if word in vocabulary
            )
            scores[name] = doc_counts[name] * math.exp(
                log_likelihood / math.sqrt(len(words) or 1)
            )
        yield {name: score / sum(scores.values()) for name, score in scores.items()}


def collect_posteriors(spark, train_rows, texts):
    domains, train_texts = zip(*train_rows)
    labels = small_table(
        spark, list(enumerate(domains)), "doc_id BIGINT, domain STRING"
    )
    classifier = fit_domain_classifier(documents(spark, train_texts), labels, "abc")
    return [
        row.posterior
        for _, row in sorted(
            index_by_id(classifier.posteriors(documents(spark, texts))).items()
        )
    ]


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_posteriors_match_reference_naive_bayes(request, session):
    rng = random.Random(3)
    alphabets = {"a": "xxY", "b": "xyy!", "c": "Xy."}
    train_rows = [
        (domain, random_text(rng, 200, alphabets[domain]))
        for domain in rng.choices("aaabbc", k=40)
    ]
    texts = [
        None,
        " ",
        "... ",
        *(random_text(rng, size, "xXyz.") for size in range(60)),
        "xy " * 3000,
    ]
    expected = list(map(pytest.approx, reference_posteriors(train_rows, texts)))
    assert (
        collect_posteriors(request.getfixturevalue(session), train_rows, texts)
        == expected
    )


def test_distinguishes_domains_that_differ_only_in_rare_words(spark):
    common = " ".join(f"w{i}" for i in range(25_000))
    rare = {domain: " ".join(f"{domain}{i}" for i in range(30)) for domain in "ab"}
    actual = collect_posteriors(
        spark,
        [(domain, f"{common} {common} {rare[domain]}") for domain in rare],
        [*rare.values()],
    )
    assert actual[0]["a"] > 0.99 and actual[1]["b"] > 0.99


def test_rates_equal_budget_without_labels_and_empty_input_returns_no_rows(spark):
    docs = documents(spark, ["one two", None])
    classifier = fit_domain_classifier(
        docs, small_table(spark, [], "doc_id BIGINT, domain STRING"), "abc"
    )
    assert [
        row.rate
        for row in fit_sampling_rates(
            classifier.posteriors(docs), WEIGHTS, budget=0.5
        ).collect()
    ] == [0.5, 0.5]
    assert (
        fit_sampling_rates(classifier.posteriors(docs.limit(0)), WEIGHTS).collect()
        == []
    )


def test_mean_copy_count_matches_sampling_rate(spark):
    copies = (
        with_copies(spark.range(20_000).selectExpr("id AS doc_id", "1.3D AS rate"))
        .toPandas()
        .copies
    )
    assert set(copies) == {1, 2} and copies.mean() == pytest.approx(1.3, abs=0.01)


def test_query_token_shares_by_true_language_match_domain_weights(spark, medium_dir):
    rates = domain_mixture(spark, medium_dir).toPandas()
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet").merge(rates, "left")
    assert list(docs.n_tokens) == [len(text.encode().split()) for text in docs.text]
    shares = (docs.n_tokens * docs.rate).groupby(docs.lang).sum() / docs.n_tokens.sum()
    assert shares.to_dict() == pytest.approx(DOMAIN_WEIGHTS, abs=0.005)
