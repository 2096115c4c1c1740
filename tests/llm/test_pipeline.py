"""End-to-end tests for the corpus pipeline, from raw documents to packed sequences."""

from __future__ import annotations

import random
import runpy
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from reelrate.llm.inputs import DOCUMENTS
from reelrate.llm.mixing import fit_sampling_rates, with_copies
from reelrate.llm.queries import DOMAIN_WEIGHTS, train_domain_classifier
from reelrate.operators.frames import small_table
from tests.llm.corpus import index_by_id, random_text, read_texts
from tests.stops import stopped_at

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def test_interrupted_run_resumes_and_each_stage_processes_upstream_output(
    spark, medium_dir, tmp_path
):
    with stopped_at("mixing"):
        corpus_pipeline.run(spark, medium_dir, str(tmp_path))
    pieces = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).toPandas()
    non_toxic, deduped, trimmed, mixed = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert all(
        list(df) == DOCUMENTS.schema.names
        for df in (non_toxic, deduped, trimmed, mixed)
    )
    assert (
        set(non_toxic.doc_id)
        > set(deduped.doc_id)
        >= set(trimmed.doc_id)
        > set(mixed.doc_id)
        == set(pieces.doc_id)
    )

    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    pass_rates = labels.doc_id.isin(non_toxic.doc_id).groupby(labels.toxic).mean()
    assert pass_rates[0] > 0.98 and pass_rates[1] < 0.25
    assert deduped.text.is_unique and not non_toxic.text.is_unique
    encoded = trimmed.text.str.encode("utf-8")
    window_counts = Counter(
        hash(data[i : i + 200]) for data in encoded for i in range(len(data) - 199)
    )
    assert (
        max(window_counts.values()) == 1
        and (trimmed.n_chars == trimmed.text.str.len()).all()
    )
    tokens = mixed.text.str.split().str.len()
    assert tokens.sum() / trimmed.text.str.split().str.len().sum() == pytest.approx(
        corpus_pipeline.MIXTURE_BUDGET_RATIO, abs=0.05
    )
    assert tokens[mixed.lang == "en"].sum() / tokens.sum() == pytest.approx(
        0.5, abs=0.05
    )

    report = (
        corpus_pipeline.stage_report(spark, medium_dir, str(tmp_path))
        .toPandas()
        .groupby("step")
        .n_documents.sum()
    )
    assert list(report) == list(
        map(len, (read_texts(medium_dir), non_toxic, deduped, trimmed, mixed))
    )
    sequences = corpus_pipeline.training_sequences(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    ids_by_sequence = dict(zip(sequences.sequence_id, sequences.ids))
    assert sum(map(len, ids_by_sequence.values())) == pieces.length.sum()
    for piece in pieces.itertuples():
        token_ids = ids_by_sequence[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
        assert zlib.crc32(np.asarray(token_ids, "<u4")) == piece.ids_crc32


def test_stages_handle_edge_case_rows_and_column_collisions(spark, small_dir):
    long_text = random_text(random.Random(1), 160_000, "0123456789")
    dup_text = read_texts(small_dir)[0]
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (None, "no id"),
        (4, dup_text),
        (5, dup_text),
    ]
    base_df = small_table(spark, [(*row, None, None, None) for row in rows], SCHEMA)
    docs = base_df.selectExpr(
        "0 AS score", "*", "0 AS kept", "0 AS removed", "0 AS copies", "0 AS length"
    )
    outputs = {
        name: stage(spark, docs, small_dir) for name, stage in corpus_pipeline.STAGES
    }
    assert {row.doc_id for row in outputs.pop("packing").collect()} == {
        None,
        1,
        2,
        3,
        4,
        5,
    }
    assert all(result.dtypes == base_df.dtypes for result in outputs.values())
    texts = {
        name: Counter((row.doc_id, row.text) for row in result.collect())
        for name, result in outputs.items()
    }
    assert texts["toxicity"] >= Counter(rows[:5])
    assert texts["near_duplicates"] == Counter([*rows[:3], (4, dup_text)])
    assert texts["repeated_passages"] == Counter(rows[:3])
    assert texts["mixing"] and texts["mixing"] <= Counter([*rows[:3], *rows[5:]])


def test_mixing_samples_null_and_empty_texts_at_fitted_rate_without_duplicates(
    spark, small_dir
):
    blank_rows = [(10_000 + i, [None, ""][i % 2], None, None, None) for i in range(400)]
    docs = DOCUMENTS.read(spark, small_dir).union(
        small_table(spark, blank_rows * 2, SCHEMA)
    )
    mixed = index_by_id(corpus_pipeline.mix_domains(spark, docs, small_dir))
    posteriors = train_domain_classifier(spark, small_dir).posteriors(docs)
    rates = index_by_id(
        with_copies(
            fit_sampling_rates(
                posteriors,
                DOMAIN_WEIGHTS,
                corpus_pipeline.MIXTURE_BUDGET_RATIO,
                max_rate=1,
            )
        )
    )
    assert set(mixed) == {doc_id for doc_id, row in rates.items() if row.copies}
    (rate,) = {rates[doc_id].rate for doc_id, *_ in blank_rows}
    sampled_counts = Counter(
        row.text for doc_id, row in mixed.items() if doc_id >= 10_000
    )
    assert rate > 0.3 and sampled_counts == pytest.approx(
        {None: 200 * rate, "": 200 * rate}, abs=25
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name, stage):
    assert stage(spark, small_table(spark, [], SCHEMA), small_dir).collect() == []


def test_cli_lists_corpus_queries(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["reelrate.llm"])
    runpy.run_module("reelrate.llm", run_name="__main__")
    assert {"document_toxicity", "page_text"} <= {
        line.split()[0] for line in capsys.readouterr().out.splitlines()
    }
