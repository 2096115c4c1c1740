"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labeled table, gives every document a posterior over the
domains. Per-document sampling rates are then fitted so that the expected token count per domain meets its
target. Everything runs as DataFrame operations; only a few aggregates per domain are collected to the driver.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrate.llm.inputs import deduplicate_by_id
from reelrate.operators.lookup import Dimension, attach
from reelrate.storage.scratch import ScratchSpace, materialize

_SMOOTHING = 0.5
_STEPS_PER_TABLE = 8
_MAX_STEPS = 2000


@dataclass
class DomainClassifier:
    """Naive Bayes model: log priors and a table keyed by word hash with one log-likelihood column per domain."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    words: Dimension

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, posterior`` for every document, tokenizing on whitespace.

        ``posterior`` maps each domain to its probability. The log likelihood is divided by the square root
        of the token count, because the words of a text are far from independent. A null or blank text has
        no tokens and gets the priors. Rows with a null ``doc_id`` are dropped, the rest are deduplicated
        by ``doc_id``, and other columns are ignored.
        """
        domain_cols = [f"domain{index}" for index in range(len(self.domains))]
        totals = (
            attach(
                _words(deduplicate_by_id(docs.select("doc_id", "text"), "doc_id")),
                self.words,
            )
            .groupBy("doc_id")
            .agg(
                F.count_if("is_word").alias("n_tokens"),
                *(F.sum(name).alias(name) for name in domain_cols),
            )
        )
        scores = [
            F.coalesce(F.try_divide(name, F.sqrt("n_tokens")), F.lit(0.0)) + log_prior
            for name, log_prior in zip(domain_cols, self.log_priors)
        ]
        scored = totals.select(
            "doc_id", "n_tokens", F.array(*scores).cast("array<double>").alias("scores")
        )
        odds = scored.withColumn(
            "odds",
            F.transform("scores", lambda score: F.exp(score - F.array_max("scores"))),
        )
        probs = F.transform(
            "odds",
            lambda value: value
            / F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x),
        )
        domain_names = F.array(*map(F.lit, self.domains)).cast("array<string>")
        return odds.select(
            "doc_id",
            "n_tokens",
            F.map_from_arrays(domain_names, probs).alias("posterior"),
        )


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, domains: Sequence[str], sample_rows: int = 5000
) -> DomainClassifier:
    """Train on the full text of the documents in at most ``sample_rows`` rows of ``labels(doc_id, domain)``.

    Rows labeled with one of ``domains`` are sampled by hash. Domains with no sampled rows are omitted.
    """
    valid = labels.select("doc_id", "domain").filter(
        F.col("doc_id").isNotNull() & F.col("domain").isin(list(domains))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = scratch.store(
            valid.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(sample_rows)
        )
        class_counts = dict(sorted(sample.groupBy("domain").count().collect()))
        columns = {
            f"domain{index}": domain for index, domain in enumerate(class_counts)
        }
        word_counts = materialize(
            _words(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
            .filter("is_word")
            .groupBy("word")
            .agg(
                F.count("*").alias("uses"),
                *(
                    F.count_if(F.col("domain") == d).alias(c)
                    for c, d in columns.items()
                ),
            )
        )
    totals = word_counts.agg(
        F.count("*"), *(F.sum(F.col(name) + _SMOOTHING).alias(name) for name in columns)
    ).first()
    log_likelihoods = (
        F.log((F.col(name) + _SMOOTHING) / (totals[name] or 1)).alias(name)
        for name in columns
    )
    log_priors = [
        math.log(count / sum(class_counts.values())) for count in class_counts.values()
    ]
    words = Dimension(
        word_counts.select("word", *log_likelihoods), "word", never_null=["word"]
    )
    return DomainClassifier(list(class_counts), log_priors, words)


def fit_sampling_rates(
    posteriors: DataFrame,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add a sampling ``rate`` between 0 and ``max_rate`` to the output of :meth:`DomainClassifier.posteriors`.

    A domain's target is its normalized weight times ``budget`` times the corpus token count. The rates minimize
    the squared errors of the expected totals, each divided by the domain's supply (its available tokens), so an
    infeasible target is approached as closely as the bounds allow. The weight of domains with no supply is
    redistributed to the others; if none has any, all rates equal ``budget``. Equal posteriors get equal rates.

    Each step of accelerated projected gradient descent runs one aggregation. Weighting documents by token
    count makes the step size 1. The fit converges once the root mean squared error, relative to the supply,
    is provably within ``tolerance`` of the optimum.
    """
    if (
        min(weights.values(), default=-1) < 0
        or not sum(weights.values())
        or min(budget, max_rate) < 0
    ):
        raise ValueError(
            "weights, budget and max_rate must not be negative, and some weight must be positive"
        )
    probs = {
        domain: F.coalesce(F.try_element_at("posterior", F.lit(domain)), F.lit(0.0))
        for domain in weights
    }
    with ScratchSpace(posteriors.sparkSession) as scratch:
        checkpoint = scratch.store(posteriors.select("doc_id", "n_tokens", "posterior"))
        total_tokens, *domain_tokens = _sum_weighted_by_tokens(
            checkpoint, [F.lit(1.0), *probs.values()]
        )
        supply = {
            domain: tokens
            for domain, tokens in zip(weights, domain_tokens)
            if tokens > 0
        }
        scale = budget * total_tokens / (sum(weights[domain] for domain in supply) or 1)
        # Normalized by supply, a domain's total is its mean rate, and the gradient is the residual from its target.
        targets = [
            weights[domain] * scale / tokens for domain, tokens in supply.items()
        ]

        def weighted_dot(left: Sequence[float], right: Sequence[float]) -> float:
            return sum(
                tokens / total_tokens * a * b
                for tokens, a, b in zip(supply.values(), left, right)
            )

        initial_rate = float(min(budget, max_rate))
        rates = checkpoint.withColumns(
            {"rate": F.lit(initial_rate), "before": F.lit(initial_rate)}
        )
        residuals = prev_residuals = [initial_rate - rate for rate in targets]
        lower_bound = 0.0
        for step in range(_MAX_STEPS):
            momentum = step / (step + 3)
            lookahead = [
                curr + momentum * (curr - prev)
                for curr, prev in zip(residuals, prev_residuals)
            ]
            gradient = sum(
                (probs[domain] * value for domain, value in zip(supply, lookahead)),
                F.lit(0.0),
            )
            updated = (
                F.col("rate") + momentum * (F.col("rate") - F.col("before")) - gradient
            )
            projected = F.least(F.greatest(updated, F.lit(0.0)), F.lit(float(max_rate)))
            rates = rates.withColumns({"rate": projected, "before": F.col("rate")})
            if step % _STEPS_PER_TABLE == _STEPS_PER_TABLE - 1:
                rates = scratch.store(rates)
                scratch.release(checkpoint)
                checkpoint = rates

            mean_rates = (
                probs[domain] * F.col("rate") / tokens
                for domain, tokens in supply.items()
            )
            min_dot, *actuals = _sum_weighted_by_tokens(
                rates, [F.least(gradient, F.lit(0.0)) * max_rate, *mean_rates]
            )
            prev_residuals, residuals = residuals, [
                actual - target for actual, target in zip(actuals, targets)
            ]
            # The squared error is convex, so the minimum of its tangent plane over feasible rates is a lower bound.
            bound = (
                2 * min_dot / (total_tokens or 1)
                - 2 * weighted_dot(lookahead, targets)
                - weighted_dot(lookahead, lookahead)
            )
            lower_bound = max(lower_bound, bound)
            if (
                math.sqrt(weighted_dot(residuals, residuals)) - math.sqrt(lower_bound)
                <= tolerance
            ):
                return scratch.keep(rates.drop("before"))
    raise RuntimeError(
        f"the rates didn't settle in {_MAX_STEPS} steps; the classifier barely tells the domains apart"
    )


def with_copies(rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``copies`` by stochastically rounding each rate with a hash of ``doc_id``, preserving its expected value."""
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2**53
    return rates.withColumn("copies", F.floor(F.col("rate") + uniform).cast("int"))


def draw(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Repeat each row of ``docs`` by its count from :func:`with_copies`, leaving the columns unchanged."""
    sampled_ids = copies.select(
        "doc_id", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("doc_id")
    return docs.join(sampled_ids, "doc_id").select(docs["*"])


def _words(docs: DataFrame) -> DataFrame:
    """Explode texts into word hashes, ignoring case and trailing punctuation. Texts with no words still get a row."""
    exploded = docs.withColumn(
        "word", F.explode_outer(F.split(F.lower("text"), r"\s+"))
    ).drop("text")
    trimmed = F.rtrim("word", F.lit(string.punctuation))
    is_word = F.coalesce(F.col("word") != "", F.lit(False))
    return exploded.withColumns(
        {"is_word": is_word, "word": F.xxhash64(F.when(is_word, trimmed))}
    )


def _sum_weighted_by_tokens(df: DataFrame, values: Sequence[Column]) -> list[float]:
    return [
        total or 0.0
        for total in df.agg(
            *(F.sum(F.col("n_tokens") * value) for value in values)
        ).first()
    ]
