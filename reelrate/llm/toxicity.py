"""Toxic span detection with a conditional random field (CRF), and document scoring from its marginals.

The tagger is trained on span-annotated texts. When only document-level labels are available,
:func:`mark_cue_words` derives weak span labels from cues: words and stems that distinguish toxic documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrate.llm.batches import (
    split_batches_by_bytes,
    to_list_array,
    to_struct_array,
    find_run_offsets,
    mix64,
    make_text_udf,
    expand_counts,
)
from reelrate.llm.crf import FEATURE_BITS, ChainCrf
from reelrate.llm.fitting import fit_logistic, sigmoid
from reelrate.llm.inputs import sample_per_class
from reelrate.llm.words import Words
from reelrate.operators.lookup import Dimension, attach
from reelrate.storage.scratch import ScratchSpace

THRESHOLD = 0.7

_STEM_BYTES = (4, 5, 6, 7)
_WINDOW_WORDS = 16
_CLEAN_WINDOWS_PER_TOXIC = 4
_TOP_K_WORDS = 2  # number of top word marginals used to score a document, alongside the RMS of all marginals
_TAGGER_PENALTY, _SCORE_PENALTY = 0.1, 0.05
_SAMPLE_ROWS_PER_TASK = 1000

# A cue must be at least _CUE_LIFT times as frequent in toxic documents as in clean ones. In at least
# _CUE_DOCUMENTS toxic documents, its support must also reach _CUE_SHARE of that of the document's strongest cue.
_CUE_LIFT, _CUE_DOCUMENTS, _CUE_SHARE = 25, 3, 0.3

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"


@dataclass
class ToxicityModel:
    """A span tagger and the logistic regression weights that map its marginals to a document score."""

    tagger: ChainCrf
    weights: np.ndarray
    intercept: float

    def assess(self, text: Column | str) -> Column:
        """Return a struct of a text's ``score`` (0 to 1) and toxic ``spans`` (end-exclusive character offsets).

        A null or empty text gets no spans and the baseline score for all-zero features. The result depends
        only on the text, so it is unaffected by null ids, duplicate rows and other columns.
        """

        def compute(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            marginals = _predict_marginals(self.tagger, words)
            score = sigmoid(
                _document_features(words, marginals) @ self.weights + self.intercept
            )
            return to_struct_array(
                score=score, spans=_extract_spans(words, marginals > 0.5)
            )

        return make_text_udf(compute, f"score DOUBLE, spans {_SPANS_TYPE}")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 3000,
    max_toxic_windows: int = 3000,
) -> ToxicityModel:
    """Fit a model on the ``text`` of at most ``max_per_class`` documents for each value of ``labels.toxic``.

    ``max_toxic_windows`` is passed to :func:`fit_tagger`. Null labels are ignored. Texts are deduplicated, and
    count as toxic if any duplicate is. If either class has no examples, the model scores every text 0.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sampled_docs = sample_per_class(
            docs.select("doc_id", "text"), labels, "toxic", max_per_class
        )
        deduplicated = sampled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
        sample = scratch.store(
            deduplicated.repartition(2 * max_per_class // _SAMPLE_ROWS_PER_TASK + 1)
        )
        # Materialize first: two Python operators in one task would permanently double the number of Python workers.
        tagger = fit_tagger(scratch.store(mark_cue_words(sample)), max_toxic_windows)

        def extract_features(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            return pa.array(
                list(_document_features(words, _predict_marginals(tagger, words)))
            )

        rows = sorted(
            sample.select(
                make_text_udf(extract_features, "ARRAY<DOUBLE>")("text"), "toxic"
            ).collect()
        )
    if len({toxic for _, toxic in rows}) < 2:
        return ToxicityModel(tagger, np.zeros(_TOP_K_WORDS + 1), -np.inf)
    return ToxicityModel(
        tagger, *fit_logistic(*map(np.array, zip(*rows)), _SCORE_PENALTY)
    )


def mark_cue_words(sample: DataFrame) -> DataFrame:
    """Convert ``text, toxic`` rows to ``text, spans``, where the spans cover the cue words in toxic texts."""
    cues = _find_cues(sample)

    def compute(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        features = _hash_features(words)
        is_cue = pc.is_in(features.view(np.int64).ravel(), pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        return _extract_spans(words, is_cue.reshape(features.shape).any(axis=0))

    return sample.select(
        "text",
        make_text_udf(compute, _SPANS_TYPE)(F.expr("if(toxic = 1, text, '')")).alias(
            "spans"
        ),
    )


def fit_tagger(examples: DataFrame, max_toxic_windows: int = 3000) -> ChainCrf:
    """Fit the CRF on ``text, spans`` rows, labelling a word as toxic if it starts within a span.

    Texts are split into short word windows, which are sampled by hash: at most ``max_toxic_windows`` that
    contain a toxic word, and at most four times that limit that do not.
    """
    with ScratchSpace(examples.sparkSession) as scratch:
        annotated = examples.select(
            F.make_valid_utf8("text").alias("text"), F.col("spans").cast(_SPANS_TYPE)
        )
        windows = scratch.store(
            annotated.mapInArrow(
                _split_into_windows, "slots ARRAY<INT>, tags ARRAY<BOOLEAN>"
            )
        )
        is_toxic = F.array_contains("tags", True)
        sort_key = F.xxhash64("slots", "tags")
        strata = (is_toxic, max_toxic_windows), (
            ~is_toxic,
            _CLEAN_WINDOWS_PER_TOXIC * max_toxic_windows,
        )
        sample = pa.concat_tables(
            windows.filter(condition).orderBy(sort_key).limit(limit).toArrow()
            for condition, limit in strata
        )
    feature_indices = (
        pc.list_flatten(sample["slots"]).to_numpy().reshape(-1, len(_STEM_BYTES) + 1).T
    )
    _, positions = expand_counts(pc.list_value_length(sample["tags"]).to_numpy())
    return ChainCrf.fit(
        feature_indices,
        positions == 0,
        pc.list_flatten(sample["tags"]).to_numpy(),
        _TAGGER_PENALTY,
    )


def _find_cues(sample: DataFrame) -> np.ndarray:
    def extract_distinct_features(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        sorted_hashes = (
            np.sort(hashes, None)
            for hashes in np.split(
                _hash_features(words).view(np.int64), words.offsets[1:-1], 1
            )
        )
        return pa.array(
            [hashes[find_run_offsets(hashes)[:-1]] for hashes in sorted_hashes],
            pa.list_(pa.int64()),
        )

    n_toxic, n_clean = sample.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    if not n_toxic or not n_clean:
        return np.empty(0, np.int64)
    cue = F.explode(
        make_text_udf(extract_distinct_features, "ARRAY<BIGINT>")("text")
    ).alias("cue")
    occurrences = sample.withColumn("example", F.xxhash64("text")).select(
        "example", "toxic", cue
    )
    candidate_cues = (
        occurrences.groupBy("cue")
        .agg(F.sum("toxic").alias("support"), F.sum(1 - F.col("toxic")).alias("clean"))
        .filter(
            F.col("support")
            >= F.greatest(
                F.col("clean") * (_CUE_LIFT * n_toxic / n_clean), F.lit(_CUE_DOCUMENTS)
            )
        )
    )
    # Rare words in a heavily duplicated toxic text also have high lift, but its true cues have far more support.
    is_strong_cue = F.col("support") >= _CUE_SHARE * F.max("support").over(
        Window.partitionBy("example")
    )
    with ScratchSpace(sample.sparkSession) as scratch:
        support_lookup = Dimension(
            scratch.store(candidate_cues.drop("clean")), "cue", never_null=["cue"]
        )
        strong_occurrences = (
            attach(occurrences.filter("toxic = 1"), support_lookup, how="inner")
            .withColumn("leading", is_strong_cue)
            .filter("leading")
        )
        # Safe to collect: the cues are a subset of the sample's features, and the caller bounds the sample size.
        return (
            strong_occurrences.groupBy("cue")
            .count()
            .filter(F.col("count") >= _CUE_DOCUMENTS)
            .toArrow()["cue"]
            .to_numpy()
        )


def _hash_features(words: Words) -> np.ndarray:
    """Return a matrix with one column per word, holding the hashes of the word and its stems."""
    prefixes = words.texts.leading(words.starts, words.ends - words.starts)
    return np.stack(
        [
            words.hashes,
            *(mix64(prefixes >> (64 - 8 * size) << 8 | size) for size in _STEM_BYTES),
        ]
    )


def _feature_indices(words: Words) -> np.ndarray:
    return (_hash_features(words) >> (64 - FEATURE_BITS)).view(np.int64)


def _predict_marginals(tagger: ChainCrf, words: Words) -> np.ndarray:
    return tagger.marginals(_feature_indices(words), words.opens_text())


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return each text's top-k marginals and the scaled RMS of all its marginals. Neither grows with added clean text."""
    non_empty = np.flatnonzero(words.counts)
    starts = words.offsets[non_empty]
    remaining = marginals.copy()
    features = np.zeros((len(words.counts), _TOP_K_WORDS + 1))
    features[non_empty, -1] = 10 * np.sqrt(
        np.add.reduceat(marginals**2, starts) / words.counts[non_empty]
    )
    for rank in range(_TOP_K_WORDS):
        features[non_empty, rank] = np.maximum.reduceat(remaining, starts)
        max_indices = np.flatnonzero(
            remaining == np.repeat(features[:, rank], words.counts)
        )
        remaining[max_indices[max_indices.searchsorted(starts)]] = 0
    return np.minimum(features, 1)


def _extract_spans(words: Words, is_tagged: np.ndarray) -> pa.Array:
    """Return the character spans of consecutive tagged words in each text."""
    continues_span = is_tagged & np.roll(is_tagged, 1) & ~words.opens_text()
    first = np.flatnonzero(is_tagged & ~continues_span)
    last = np.flatnonzero(is_tagged & ~np.roll(continues_span, -1))
    start, end = words.in_characters(
        np.stack([words.starts[first], words.ends[last]]), words.owners[first]
    )
    return to_list_array(
        first.searchsorted(words.offsets),
        to_struct_array(start=start.astype(np.int32), end=end.astype(np.int32)),
    )


def _split_into_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        words, spans = Words(batch["text"]), batch["spans"].flatten()
        # Pack text index and character offset into one sort key. A word is in a span if more spans have started than ended.
        word_keys = words.owners << 32 | words.in_characters(words.starts, words.owners)
        text_keys = pc.list_parent_indices(batch["spans"]).to_numpy() << 32
        n_started, n_ended = (
            np.sort(text_keys | endpoints.to_numpy()).searchsorted(word_keys, "right")
            for endpoints in spans.flatten()
        )
        window_offsets = np.append(
            np.flatnonzero(expand_counts(words.counts)[1] % _WINDOW_WORDS == 0),
            len(word_keys),
        )
        feature_indices = _feature_indices(words).astype(np.int32)
        tags = n_started > n_ended
        yield pa.record_batch(
            {
                "slots": to_list_array(
                    window_offsets * len(feature_indices), feature_indices.T.ravel()
                ),
                "tags": to_list_array(window_offsets, tags),
            }
        )
