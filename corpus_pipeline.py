"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the output of the previous one. All but the last return the ``documents`` schema and
drop any extra columns. The classifiers are always trained on the labelled documents in the data directory,
regardless of a stage's input.

No stage truncates long texts; only packing splits them into chunks, and it keeps every chunk. Null and
empty texts pass through the first three stages unchanged. Mixing samples them at the rate of a text with no
detectable language, and packing gives each a chunk containing only the EOS token. Tie-breaking: a score equal
to the toxicity threshold is toxic, a similarity equal to the threshold is a match, the smallest id in a
duplicate cluster is kept, and every occurrence of a repeated passage is removed. Rows with a null or duplicate
``doc_id`` are dropped by the first stage that compares documents. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrate.llm.inputs import DOCUMENTS, LABELS, deduplicate_by_id
from reelrate.llm.jaccard import group_near_duplicates
from reelrate.llm.mixing import draw, fit_sampling_rates, with_copies
from reelrate.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from reelrate.llm.queries import (
    DOMAIN_WEIGHTS,
    get_default_tokenizer_path,
    train_domain_classifier,
    train_toxicity_model,
)
from reelrate.llm.repeats import remove_repeats
from reelrate.llm.toxicity import THRESHOLD
from reelrate.operators.frames import union_all
from reelrate.session import get_session
from reelrate.sources.tables import get_table_paths
from reelrate.storage.job_folder import JobFolder

# Fraction of tokens kept by mixing. Leaves enough headroom to meet the target weights without oversampling.
MIXTURE_BUDGET_RATIO = 0.7

_COLUMNS = DOCUMENTS.schema.names


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    return docs.select(_COLUMNS).filter(
        train_toxicity_model(spark, data_dir).assess("text")["score"] < THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    docs = deduplicate_by_id(docs.select(_COLUMNS), "doc_id")
    return docs.join(
        group_near_duplicates(docs).filter("NOT kept"), "doc_id", "left_anti"
    )


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove all 200-byte passages that occur more than once, and drop documents left blank as a result."""
    is_unchanged = F.size("removed") == 0
    cleaned = remove_repeats(docs.select(_COLUMNS)).filter(
        is_unchanged | F.col("kept_text").rlike(r"\S")
    )
    text = F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("kept_text"))
    return cleaned.withColumns({"text": text, "n_chars": n_chars}).select(_COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents without replacement so that each language reaches its target share of tokens."""
    docs = deduplicate_by_id(docs.select(_COLUMNS), "doc_id")
    posteriors = train_domain_classifier(spark, data_dir).posteriors(docs)
    return draw(
        docs,
        with_copies(
            fit_sampling_rates(
                posteriors, DOMAIN_WEIGHTS, budget=MIXTURE_BUDGET_RATIO, max_rate=1
            )
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    return pack_pieces(tokenize_into_pieces(docs, get_default_tokenizer_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result. Rerunning with the same ``output_dir`` resumes the job."""
    return _run_stages(_job(spark, data_dir, output_dir), data_dir)["packing"]


def training_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Complete :func:`run`, then write the ``sequences`` table with token ids and document offsets."""
    job = _job(spark, data_dir, output_dir)
    results = _run_stages(job, data_dir)
    chunks = tokenize_into_pieces(
        results["mixing"], get_default_tokenizer_path(), with_ids=True
    )
    return job.table(
        "sequences", partial(assemble_sequences, results["packing"], chunks)
    )


def stage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Complete :func:`run`, then count documents and characters per language after each stage except packing."""
    results = _run_stages(_job(spark, data_dir, output_dir), data_dir)
    del results["packing"]
    stage_docs = union_all(
        [
            docs.select(
                F.lit(step).alias("step"), F.lit(name).alias("stage"), "lang", "n_chars"
            )
            for step, (name, docs) in enumerate(results.items())
        ]
    )
    agg_exprs = F.count("*").alias("n_documents"), F.sum("n_chars").alias("n_chars")
    return (
        stage_docs.groupBy("step", "stage", "lang")
        .agg(*agg_exprs)
        .orderBy("step", "lang")
    )


def _job(spark: SparkSession, data_dir: str, output_dir: str | None) -> JobFolder:
    inputs = get_table_paths(data_dir, DOCUMENTS, LABELS)
    settings = {
        "threshold": THRESHOLD,
        "weights": DOMAIN_WEIGHTS,
        "share": MIXTURE_BUDGET_RATIO,
    }
    return JobFolder(
        spark,
        "corpus_pipeline",
        output_dir,
        inputs,
        tokenizer=get_default_tokenizer_path(),
        **settings,
    )


def _run_stages(job: JobFolder, data_dir: str) -> dict[str, DataFrame]:
    results = {"input": (docs := DOCUMENTS.read(job.spark, data_dir))}
    for name, stage in STAGES:
        results[name] = docs = job.table(
            name, partial(stage, job.spark, docs, data_dir)
        )
    return results


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "output_dir", help="where to write each stage's result and the sequences"
    )
    folders = vars(parser.parse_args())
    training_sequences(get_session(), **folders)
    stage_report(get_session(), **folders).show(100)
