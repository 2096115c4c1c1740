"""Tests for the quality classifier's held-out accuracy, and for site priors against a pandas reference."""

from __future__ import annotations

import math
import random
import re
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelrate.llm.quality import (
    fit_quality_classifier,
    compute_site_posteriors,
    extract_url_levels,
)
from reelrate.llm.queries import document_quality, page_quality
from reelrate.operators.frames import small_table
from tests.llm.corpus import index_by_id, documents, random_text

LEVELS = ("host", "path")
SCHEMA = "id BIGINT, host STRING, path STRING, p DOUBLE"


def posteriors(spark, rows):
    df = small_table(spark, rows, SCHEMA).selectExpr("*", "'clash' AS score", "0 AS n")
    return compute_site_posteriors(
        df, "id", F.col("p"), {name: F.col(name) for name in LEVELS}
    )


def plain_signals(text):
    data = text.encode()
    words = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
    lines = [line for line in text.split("\n") if line]
    n_bytes = len(data) or 1
    n_words = len(words) or 1
    patterns = "[A-Z]", "[0-9]", "[.,]", r"[\x00-\x20]"
    upper_ratio, digit_ratio, punct_ratio, space_ratio = (
        len(re.findall(pattern, text)) / n_bytes for pattern in patterns
    )
    return [
        *(math.log(1 + len(words)), upper_ratio, digit_ratio, punct_ratio),
        1 - punct_ratio - space_ratio - sum(map(len, words)) / n_bytes,
        sum(map(len, words)) / n_words,
        sum(len(word) <= 3 for word in words) / n_words,
        sum(first == second for first, second in pairwise(words)) / n_words,
        *(1 - len(set(items)) / len(items) if items else 0 for items in (words, lines)),
        len(lines) / n_words,
    ]


def test_probabilities_match_per_text_reference(spark):
    rng = random.Random(5)
    fragments = [
        "The ",
        "the ",
        "Éclair ",
        "42 ",
        "so, ",
        "end.\n",
        "end.\n\n",
        "#_ ",
        "“q” ",
        "\t",
    ]
    texts = [
        "",
        *(
            "".join(rng.choices(fragments, k=size % 40)) + random_text(rng, size % 3)
            for size in range(200)
        ),
    ]
    labels = [(doc_id, int(text.count("end") < 3)) for doc_id, text in enumerate(texts)]
    docs = documents(spark, texts)
    model = fit_quality_classifier(
        docs, small_table(spark, labels, "doc_id BIGINT, quality INT")
    )
    expected = []
    for signals in map(plain_signals, texts):
        features = [
            min(max((signal - low) / max(high - low, 1e-9), 0), 1) - 0.5
            for lower_knots, upper_knots in pairwise(model.knots)
            for signal, low, high in zip(signals, lower_knots, upper_knots, strict=True)
        ]
        expected.append(1 / (1 + math.exp(-model.weights @ features - model.intercept)))
    assert min(expected) < 0.1 and max(expected) > 0.9
    assert [
        value for (value,) in docs.select(model.probability("text")).collect()
    ] == pytest.approx(expected)


def test_posteriors_match_hierarchical_formulas(at_scale):
    rng = np.random.default_rng(1)
    host = rng.zipf(1.5, 3000) % 40
    path = rng.integers(0, 4, 3000)
    true_rate = np.clip(
        rng.uniform(0.2, 0.8, 40)[host] + rng.normal(0, 0.15, (40, 4))[host, path],
        0.05,
        0.95,
    )
    pdf = pd.DataFrame(
        {
            "host": host.astype(str),
            "path": path.astype(str),
            "p": rng.beta(true_rate, 1 - true_rate),
        }
    )
    actual = (
        posteriors(at_scale, list(pdf.itertuples()))
        .toPandas()
        .set_index("id")
        .sort_index()
    )

    mean = rate = prior = pdf.p.mean()
    for depth, name in enumerate(LEVELS, 1):
        groups = pdf.groupby(list(LEVELS[:depth])).p
        n = groups.transform("size")
        p_sum = groups.transform("sum")
        dispersion = ((p_sum / n - rate) ** 2).sum() / pdf.p.var(ddof=0)
        strength = (len(pdf) - groups.ngroups) / (dispersion - groups.ngroups) - 1
        rate = (p_sum + strength * rate) / (n + strength)
        prior = (p_sum - pdf.p + strength * prior) / (n - 1 + strength)
        np.testing.assert_allclose(actual[f"{name}_prior"], prior)
    p_sum = pdf.p * prior / mean
    negative_weight = (1 - pdf.p) * (1 - prior) / (1 - mean)
    np.testing.assert_allclose(
        actual.score, p_sum / (p_sum + negative_weight), atol=1e-4
    )


def test_site_prior_resolves_ambiguous_text_unless_site_is_sparse_or_unknown(spark):
    rows = [
        ("good", "a", 0.5),
        ("spam", "a", 0.5),
        ("new", "a", 0.5),
        (None, None, 0.5),
        ("good", None, None),
    ]
    rows += [
        (host, "a", p) for host, p in (("good", 0.9), ("spam", 0.1)) for _ in range(50)
    ]
    actual = index_by_id(
        posteriors(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    assert [actual[doc_id].score for doc_id in range(5)] == pytest.approx(
        [0.89, 0.11, 0.5, 0.5, 0.88], abs=0.01
    )
    assert actual[0].kept and not actual[1].kept


def test_handles_duplicates_null_keys_and_empty_input(spark):
    rows = [(1, "a", "b", 1.0), (1, "a", "b", 1.0), (None, "a", "b", 1.0)]
    assert [row.kept for row in posteriors(spark, rows).collect()] == [True] * 3
    assert posteriors(spark, []).collect() == []


def test_extracts_url_levels(spark):
    urls = [
        "https://WWW.Example.org:80/news/1?x=/y/",
        "http://m.example.org/top.html",
        "not a url",
        None,
    ]
    levels = (
        documents(spark, urls).select(*extract_url_levels("text").values()).collect()
    )
    assert levels == [
        ("example.org", "news"),
        ("m.example.org", ""),
        (None, None),
        (None, None),
    ]


def test_classifier_handles_null_empty_and_very_long_texts_and_missing_labels(spark):
    rng = random.Random(2)
    texts = [random_text(rng, rng.randint(20, 90)) for _ in range(60)]
    texts += [
        None,
        "",
        *(
            random_text(rng, rng.randint(1, 90)).upper().replace(" ", "!! ")
            for _ in range(58)
        ),
    ]
    label_rows = [(doc_id, int(doc_id < 60)) for doc_id in range(120)] + [(5, None)]
    labels = small_table(spark, label_rows, "doc_id BIGINT, quality INT")
    long_text = random_text(rng, 200_000)
    test_docs = documents(
        spark, [None, "", long_text, long_text.upper().replace(" ", "!! ")]
    )

    def collect_scores(model):
        return [
            score for (score,) in test_docs.select(model.probability("text")).collect()
        ]

    null, empty, good, bad = collect_scores(
        fit_quality_classifier(documents(spark, texts), labels)
    )
    assert null == empty and bad < 0.5 < good
    assert (
        collect_scores(fit_quality_classifier(documents(spark, []), labels.limit(0)))
        == [0.5] * 4
    )


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scored = document_quality(spark, medium_dir).toPandas()
    assert len(scored) == len(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert (held_out.kept == (held_out.quality == 1)).mean() > 0.97


def test_every_page_has_score_and_matching_host_and_path(spark, small_dir):
    pages = pd.read_parquet(f"{small_dir}/pages.parquet").merge(
        page_quality(spark, small_dir).toPandas(), "left"
    )
    assert pages.score.between(0, 1).all()
    assert all(
        f"{page.host}/{page.path}/" in page.url.lower() for page in pages.itertuples()
    )
