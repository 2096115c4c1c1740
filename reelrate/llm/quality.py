"""Document quality scoring with hierarchical empirical Bayes, combining a text classifier with site-level priors."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.llm.batches import TextBuffer, find_run_offsets, make_text_udf
from reelrate.llm.fitting import fit_logistic, sigmoid
from reelrate.llm.inputs import sample_per_class
from reelrate.llm.words import Words
from reelrate.operators.lookup import Dimension, attach
from reelrate.storage.scratch import materialize

_NUM_FEATURES = 11
_KNOT_QUANTILES = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
_L2_PENALTY = 0.5
_PROBABILITY_EPSILON = 1e-6  # probabilities are clipped to [epsilon, 1 - epsilon]
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e9  # pseudo-counts, in documents


@dataclass
class QualityClassifier:
    """A logistic regression model with one piecewise linear term per text feature."""

    knots: np.ndarray
    weights: np.ndarray
    intercept: float

    def probability(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality. Null text is scored as an empty string."""

        def predict_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _piecewise_linear_basis(_extract_features(texts), self.knots)
                    @ self.weights
                    + self.intercept
                )
            )

        return make_text_udf(predict_batch, "DOUBLE")(text)


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, per_class: int = 10_000
) -> QualityClassifier:
    """Fit a classifier on the ``text`` of at most ``per_class`` documents per value of ``labels.quality``.

    The intercept is corrected to match the class distribution of the full label set. Null labels are
    ignored. If there are no labels, every text scores 0.5.
    """
    features_udf = make_text_udf(
        lambda texts: pa.array(list(_extract_features(texts))), "ARRAY<DOUBLE>"
    )
    sampled_df = sample_per_class(
        docs.select("doc_id", "text"), labels, "quality", per_class
    )
    features_df = sampled_df.select(
        "doc_id", "quality", features_udf("text").alias("signals")
    )
    sample = (
        features_df.groupBy("doc_id", "quality")
        .agg(F.max("signals").alias("signals"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = pc.list_flatten(sample["signals"]).to_numpy().reshape(-1, _NUM_FEATURES)
    knots = np.quantile(
        features if len(features) else np.zeros((1, _NUM_FEATURES)),
        (0, *_KNOT_QUANTILES, 1),
        axis=0,
    )
    weights, intercept = fit_logistic(
        _piecewise_linear_basis(features, knots),
        sample["quality"].to_numpy(),
        _L2_PENALTY,
    )
    n_negative, n_positive = labels.agg(
        *(F.count_if(F.col("quality") == value) for value in (0, 1))
    ).first()
    return QualityClassifier(
        knots,
        weights,
        intercept + math.log(max(n_positive, per_class) / max(n_negative, per_class)),
    )


def extract_url_levels(url: str) -> dict[str, Column]:
    """Extract a URL's host (lowercased, without "www.") and first directory. Both are null for an invalid URL."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return {
        "host": F.regexp_replace(F.lower(host), r"^www\.", ""),
        "path": F.regexp_extract(path, "^/([^/]*)/", 1),
    }


def compute_site_posteriors(
    docs: DataFrame, key: str, evidence: Column, levels: Mapping[str, Column]
) -> DataFrame:
    """Combine each row's classifier probability ``evidence`` with the rate of high-quality documents in its groups.

    ``levels`` are nested groups ordered from coarsest to finest, such as host and path. Each group's rate
    has a beta prior centred on its parent's rate, with the corpus as the root. Prior strength is estimated
    per level from the between-group variance, so sparse groups shrink towards their parents.

    Returns ``key``, the levels, ``evidence``, a ``<level>_prior`` for each level, the posterior ``score``
    and ``kept``, which is true for scores of at least 0.5. Priors are leave-one-out: they exclude the row's
    own evidence. A null level inherits its parent's prior, and null evidence is imputed with the corpus mean.
    Every row is scored and counted, including duplicates and rows with a null key. Other columns are ignored.
    """
    level_names = list(levels)
    evidence_df = materialize(
        docs.select(
            key,
            *(levels[name].alias(name) for name in level_names),
            evidence.alias("evidence"),
        )
    )
    mean, variance = evidence_df.agg(
        F.coalesce(F.avg("evidence"), F.lit(0.5)), F.var_pop("evidence")
    ).first()
    leaf_totals_df = materialize(
        evidence_df.groupBy(*level_names).agg(
            F.count("evidence").alias("n"), F.sum("evidence").alias("good")
        )
    )

    imputed_evidence = F.coalesce("evidence", F.lit(mean))
    rate = F.lit(mean)
    prior = F.lit(mean)
    priors = {}
    group_stats = None
    for depth, name in enumerate(level_names):
        n = F.col(f"_n{depth}")
        evidence_sum = F.col(f"_good{depth}")
        totals_df = leaf_totals_df.groupBy(*level_names[: depth + 1]).agg(
            F.sum("n").alias(f"_n{depth}"),
            F.coalesce(F.sum("good"), F.lit(0.0)).alias(f"_good{depth}"),
        )
        group_stats = Dimension.stored(
            totals_df if group_stats is None else attach(totals_df, group_stats),
            *level_names[: depth + 1],
        )
        has_level = F.col(name).isNotNull()
        strength = _estimate_prior_strength(
            group_stats.rows.filter(has_level & (n > 0)),
            n,
            evidence_sum,
            rate,
            variance,
        )
        rate = F.when(
            has_level, (evidence_sum + strength * rate) / (n + strength)
        ).otherwise(rate)
        loo_sum = evidence_sum - F.coalesce("evidence", F.lit(0.0))
        loo_count = n - F.col("evidence").isNotNull().cast("int")
        prior = F.when(
            has_level, (loo_sum + strength * prior) / (loo_count + strength)
        ).otherwise(prior)
        priors[f"{name}_prior"] = prior

    posterior_odds = _odds(imputed_evidence) * _odds(prior) / _odds(F.lit(mean))
    joined_df = evidence_df if group_stats is None else attach(evidence_df, group_stats)
    return joined_df.select(
        *evidence_df.columns,
        *(column.alias(name) for name, column in priors.items()),
        (posterior_odds / (1 + posterior_odds)).alias("score"),
        (posterior_odds >= 1).alias("kept"),
    )


def _estimate_prior_strength(
    groups_df: DataFrame,
    n: Column,
    evidence_sum: Column,
    parent_rate: Column,
    variance: float | None,
) -> float:
    """Estimate the weight of the parent's rate, as a pseudo-count of documents, by the method of moments."""
    sum_of_squares, n_groups, n_docs = groups_df.agg(
        F.sum((evidence_sum - n * parent_rate) ** 2 / n), F.count("*"), F.sum(n)
    ).first()
    if not variance or not n_groups or n_docs == n_groups:
        return _STRONGEST_PRIOR
    correlation = (sum_of_squares / variance - n_groups) / (n_docs - n_groups)
    return max(1 / max(correlation, 1 / _STRONGEST_PRIOR) - 1, _WEAKEST_PRIOR)


def _odds(probability: Column) -> Column:
    return (
        1
        / (
            1
            - F.least(
                F.greatest(probability, F.lit(_PROBABILITY_EPSILON)),
                F.lit(1 - _PROBABILITY_EPSILON),
            )
        )
        - 1
    )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand each feature into one linear ramp per pair of adjacent knots, clipped and centred on zero."""
    ramps = (features[:, None, :] - knots[:-1]) / np.maximum(
        np.diff(knots, axis=0), 1e-9
    )
    return np.clip(ramps, 0, 1).reshape(len(features), knots[:-1].size) - 0.5


def _extract_features(values: pa.Array) -> np.ndarray:
    """Return one feature row per text: length statistics, character class ratios, and word and line repetition."""
    texts = TextBuffer.of(values)
    words = Words(values)
    data = texts.bytes
    n_bytes = np.maximum(np.diff(texts.offsets), 1)
    n_words = np.maximum(words.counts, 1)

    def byte_fraction(mask: np.ndarray) -> np.ndarray:
        return texts.counts(np.flatnonzero(mask)) / n_bytes

    def mean_per_word(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, word_values, len(texts)) / n_words

    word_lengths = words.ends - words.starts
    punctuation_fraction = byte_fraction((data == ord(".")) | (data == ord(",")))
    line_starts, line_ends = texts.runs(data != ord("\n"))
    return np.column_stack(
        [
            np.log1p(words.counts),
            byte_fraction((data >= ord("A")) & (data <= ord("Z"))),
            byte_fraction((data >= ord("0")) & (data <= ord("9"))),
            punctuation_fraction,
            1
            - punctuation_fraction
            - byte_fraction(data <= ord(" "))
            - mean_per_word(word_lengths) * n_words / n_bytes,
            mean_per_word(word_lengths),
            mean_per_word(word_lengths <= 3),
            mean_per_word(
                (words.hashes == np.roll(words.hashes, 1)) & ~words.opens_text()
            ),
            _duplicate_fraction(words.owners, words.hashes, len(texts)),
            _duplicate_fraction(
                texts.owners(line_starts),
                texts.hashes(line_starts, line_ends),
                len(texts),
            ),
            texts.counts(line_starts) / n_words,
        ]
    )


def _duplicate_fraction(
    text_idx: np.ndarray, hashes: np.ndarray, n_texts: int
) -> np.ndarray:
    keys = np.sort(text_idx << 40 | (hashes >> 24).view(np.int64))
    distinct_counts = np.bincount(
        keys[find_run_offsets(keys)[:-1]] >> 40, minlength=n_texts
    )
    return 1 - np.maximum(distinct_counts, 1) / np.maximum(
        np.bincount(text_idx, minlength=n_texts), 1
    )
