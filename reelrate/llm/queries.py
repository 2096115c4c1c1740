"""Queries that run each corpus operator on a full table in a data directory, using production settings."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.llm.alignment import align_tokens, count_token_pairs, with_link_scores
from reelrate.llm.contamination import find_contamination
from reelrate.llm.embedding_dedup import group_similar_embeddings
from reelrate.llm.hamming_search import find_nearest_codes, sign_code
from reelrate.llm.html_text import with_visible_text
from reelrate.llm.inputs import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    is_held_out,
)
from reelrate.llm.jaccard import group_near_duplicates
from reelrate.llm.mixing import (
    DomainClassifier,
    fit_domain_classifier,
    fit_sampling_rates,
    with_copies,
)
from reelrate.llm.packing import pack_pieces, tokenize_into_pieces
from reelrate.llm.quality import (
    QualityClassifier,
    fit_quality_classifier,
    compute_site_posteriors,
    extract_url_levels,
)
from reelrate.llm.repeats import remove_repeats
from reelrate.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity
from reelrate.llm.vector_codes import compress_vectors
from reelrate.operators.lookup import Dimension, attach

TOKENIZER_FILE = "word_bpe_49k.json"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Target fraction of training tokens per language.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
QUERY_EVERY = 20


def get_default_tokenizer_path() -> str:
    """Return the path of the production tokenizer under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _load_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return DOCUMENTS.read(spark, data_dir), LABELS.read(spark, data_dir).filter(
        ~is_held_out()
    )


def train_quality_classifier(spark: SparkSession, folder: str) -> QualityClassifier:
    """Train the quality classifier on the data in ``folder``, excluding held-out labels."""
    return fit_quality_classifier(*_load_training_data(spark, folder))


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the data in ``folder``, excluding held-out labels."""
    return fit_toxicity(*_load_training_data(spark, folder))


def train_domain_classifier(spark: SparkSession, folder: str) -> DomainClassifier:
    """Train the domain classifier on the labelled documents in ``folder``, using language as the domain."""
    docs, labels = _load_training_data(spark, folder)
    domain_labels = docs.select("doc_id", F.col("lang").alias("domain")).join(
        labels, "doc_id", "left_semi"
    )
    return fit_domain_classifier(docs, domain_labels, list(DOMAIN_WEIGHTS))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, using its source as the host level and its language as the path level."""
    evidence = train_quality_classifier(spark, data_dir).probability("text")
    levels = {"host": F.col("source"), "path": F.col("lang")}
    scored_df = compute_site_posteriors(
        DOCUMENTS.read(spark, data_dir), "doc_id", evidence, levels
    )
    return scored_df.withColumn("held_out", is_held_out())


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every web page's visible text, using priors for its URL host and path."""
    evidence = train_quality_classifier(spark, data_dir).probability("text")
    return compute_site_posteriors(
        page_text(spark, data_dir), "page_id", evidence, extract_url_levels("url")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from every web page."""
    return with_visible_text(PAGES.read(spark, data_dir)).drop("html")


def domain_mixture(
    spark: SparkSession, data_dir: str, budget: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Compute how many times to sample each document so that each language reaches its target token fraction."""
    posteriors = train_domain_classifier(spark, data_dir).posteriors(
        DOCUMENTS.read(spark, data_dir)
    )
    return with_copies(fit_sampling_rates(posteriors, DOMAIN_WEIGHTS, budget, max_rate))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.93."""
    return group_similar_embeddings(EMBEDDINGS.read(spark, data_dir))


def nearest_sign_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest other embeddings to every 20th embedding, by Hamming distance between sign codes."""
    codes_df = EMBEDDINGS.read(spark, data_dir).select(
        "vec_id", sign_code("embedding").alias("code")
    )
    return find_nearest_codes(
        codes_df, codes_df.filter(F.col("vec_id") % QUERY_EVERY == 0), k
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and return the offsets of the toxic spans."""
    assessment = train_toxicity_model(spark, data_dir).assess("text")
    return DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        is_held_out().alias("held_out"),
        assessment["score"].alias("score"),
        (assessment["score"] >= THRESHOLD).cast("int").alias("predicted"),
        assessment["spans"].alias("spans"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report each document's removed byte count and a digest of the rest."""
    deduplicated_df = remove_repeats(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return the position of each document piece."""
    return pack_pieces(
        tokenize_into_pieces(
            DOCUMENTS.read(spark, data_dir),
            tokenizer_path or get_default_tokenizer_path(),
        )
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more."""
    return group_near_duplicates(DOCUMENTS.read(spark, data_dir))


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every embedding to four bytes and report its error, its label's total error and a codebook digest."""
    encoded_df, codebooks = compress_vectors(
        EMBEDDINGS.read(spark, data_dir), keep=["label"]
    )
    label_errors = Dimension.stored(
        encoded_df.groupBy("label").agg(F.try_sum("error").alias("label_error")),
        "label",
    )
    digest = sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return attach(encoded_df, label_errors).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def _get_alignment_tokenizer_paths(folder: str | None) -> list[str]:
    return [
        os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        for name in ALIGNED_FILES
    ]


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align two tokenizers on every document and score its token links by their frequency in the corpus."""
    aligned_df = align_tokens(
        DOCUMENTS.read(spark, data_dir),
        *_get_alignment_tokenizer_paths(tokenizer_dir),
        ["notation", "links"],
    )
    hashed_df = aligned_df.withColumn(
        "groups_sha256", F.expr("if(n_groups > 0, sha2(notation, 256), '')")
    )
    scored_df = with_link_scores(hashed_df.drop("notation"))
    return scored_df.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def vocabulary_map(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count how often token IDs from two tokenizers cover the same text, and flag each ID's most likely matches."""
    return count_token_pairs(
        align_tokens(
            DOCUMENTS.read(spark, data_dir),
            *_get_alignment_tokenizer_paths(tokenizer_dir),
            ["links"],
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the matching item IDs."""
    contamination_df = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )
