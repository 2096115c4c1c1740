"""Tests for the CRF against enumeration of all tag sequences, and for the toxicity model's held-out accuracy."""

from __future__ import annotations

import math
import random
import shutil
import zlib
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from reelrate.llm import toxicity
from reelrate.llm.crf import forward_backward
from reelrate.llm.queries import document_toxicity
from reelrate.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_tagger,
    fit_toxicity,
    mark_cue_words,
)
from reelrate.llm.words import Words
from reelrate.operators.frames import small_table
from tests.llm.corpus import documents, random_text

# These insults are made up for the test.
INSULTS = ["zorkhead", "quaxxer", "flumwit"]


def score_texts(spark, model, texts):
    rows = documents(spark, texts).select("text", model.assess("text")).collect()
    return [
        (score, [text[start:end] for start, end in spans])
        for text, (score, spans) in rows
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        f"{random_text(rng, 30)} {rng.choice(INSULTS)} {random_text(rng, 9)} {rng.choice(INSULTS)}"
        for _ in range(60)
    ]
    texts += [None, "", *(random_text(rng, 60) for _ in range(140))]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(200)] + [
        (200, None),
        (None, 1),
        (0, 1),
        (999, 0),
    ]
    docs = documents(spark, texts).selectExpr("*", "'clash' AS toxic", "1 AS spans")
    return fit_toxicity(
        docs.union(docs.limit(5)),
        small_table(spark, labels, "doc_id BIGINT, toxic INT"),
    )


@pytest.mark.parametrize("cohesion", [-2.0, 0.0, 3.0])
def test_forward_backward_matches_enumeration(cohesion):
    sequences = [
        np.random.default_rng(size).normal(0, 3, size) for size in (1, 7, 2, 5, 4)
    ]
    expected, pairs, log_partition = [], 0.0, 0.0
    for scores in sequences:
        tags = np.array(list(product([0, 1], repeat=len(scores))))
        pair_counts = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ scores + cohesion * pair_counts)
        expected += list(weights @ tags / weights.sum())
        pairs = pairs + weights @ pair_counts / weights.sum()
        log_partition = log_partition + np.log(weights.sum())
    is_start = np.concatenate([np.arange(len(scores)) == 0 for scores in sequences])
    marginals, *totals = forward_backward(np.concatenate(sequences), cohesion, is_start)
    assert [*marginals, *totals] == pytest.approx([*expected, pairs, log_partition])


def test_crf_tags_benign_word_only_within_toxic_span(spark):
    rng, rows = random.Random(2), []
    for _ in range(150):
        prefix = random_text(rng, 4) + " "
        rows.append(
            (
                f"{prefix}utter zorkhead {random_text(rng, 4)}",
                [{"start": len(prefix), "end": len(prefix) + 14}],
            )
        )
        rows += [
            (f"{random_text(rng, 4)} utter {random_text(rng, 4)}", []),
            (f"utter {random_text(rng, 8)}", None),
        ]
    tagger = fit_tagger(
        small_table(
            spark, rows, "text STRING, spans ARRAY<STRUCT<start: INT, end: INT>>"
        )
    )
    actual = score_texts(
        spark,
        ToxicityModel(tagger, np.zeros(3), 0),
        ["an utter zorkhead here", "an utter joy here"],
    )
    assert [spans for _, spans in actual] == [["utter zorkhead"], []]


def test_span_offsets_are_correct_in_mixed_case_and_non_ascii_text(spark, model):
    ((score, spans),) = score_texts(
        spark, model, ["Éß 😀 “ZORKHEAD”, said the flumwit."]
    )
    assert score > THRESHOLD and spans == ["ZORKHEAD", "flumwit"]


def test_scores_match_reference_from_brute_force_marginals(spark, model):
    rng, tagger = random.Random(4), model.tagger
    texts = [
        " ".join(rng.choices([*INSULTS, *random_text(rng, 12).split()], k=1 + size % 9))
        for size in range(45)
    ]
    weights = dict(zip(tagger.slots.tolist(), tagger.weights.tolist()))
    expected = []
    for words in map(str.split, texts):
        feature_indices = [
            toxicity._feature_indices(Words(pa.array([word]))).ravel() for word in words
        ]
        scores = [
            tagger.bias + sum(weights.get(index, 0) for index in indices)
            for indices in feature_indices
        ]
        tags = np.array(list(product([0, 1], repeat=len(words))))
        potentials = np.exp(
            tags @ scores + tagger.cohesion * (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        )
        marginals = sorted(potentials @ tags / potentials.sum(), reverse=True)
        doc_features = [
            *[*marginals, 0][:2],
            min(10 * math.sqrt(np.mean(np.square(marginals))), 1),
        ]
        expected.append(
            1 / (1 + math.exp(-model.weights @ doc_features - model.intercept))
        )
    assert min(expected) < THRESHOLD < max(expected)
    assert [score for score, _ in score_texts(spark, model, texts)] == pytest.approx(
        expected
    )


def test_marks_all_cue_words_in_large_vocabulary(at_scale):
    # The numbers simulate a very large vocabulary of insults.
    words = " ".join(f"{i:06d}"[::-1] for i in range(110_000))
    rows = [(f"{words} {suffix}", 1) for suffix in "abc"] + [("a b c", 0)]
    marked = mark_cue_words(small_table(at_scale, rows, "text STRING, toxic INT"))
    assert sorted(spans for (spans,) in marked.select("spans").collect()) == [
        [],
        *[[(0, len(words))]] * 3,
    ]


def test_handles_null_empty_and_very_long_texts(spark, model):
    long_text = random_text(random.Random(3), 200_000)
    null, empty, clean, toxic = score_texts(
        spark, model, [None, "", long_text, f"{long_text} quaxxer and zorkhead"]
    )
    assert null == empty and 0 <= empty[0] < 0.1 and empty[1] == []
    assert clean[0] < 0.1 and clean[1] == []
    assert toxic[0] > THRESHOLD and toxic[1] == ["quaxxer", "zorkhead"]


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_model = fit_toxicity(
        documents(spark, []), small_table(spark, [], "doc_id BIGINT, toxic INT")
    )
    assert score_texts(spark, empty_model, ["zorkhead", None]) == [(0.0, []), (0.0, [])]
    assert score_texts(spark, empty_model, []) == []


def test_held_out_labels_do_not_leak_into_scores(spark, medium_dir, tmp_path):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in labels.doc_id]
    )
    labels.assign(toxic=labels.toxic.mask(is_held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    baseline, flipped = (
        sorted(document_toxicity(spark, path).collect())
        for path in (medium_dir, str(tmp_path))
    )
    assert any(row.predicted for row in baseline) and flipped == baseline


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scored = document_toxicity(spark, medium_dir).toPandas()
    assert len(scored) == len(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.02
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.75
