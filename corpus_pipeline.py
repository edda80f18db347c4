"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate, mask PII, and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last
preserve the input columns, including extra columns with arbitrary names. Every stage supports empty input.

    spark-submit --py-files unspent.zip --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from unspent import build_session
from unspent.llm.decontamination import find_contamination
from unspent.llm.near_duplicates import drop_near_duplicates
from unspent.llm.personal_data import sanitize
from unspent.llm.quality import ACCEPT_SCORE, fit_quality, score_quality
from unspent.llm.subword_sampling import sample_segmentations
from unspent.llm.tables import (
    load_default_vocabulary,
    read_corpus_table,
    read_training_labels,
)
from unspent.sources.scratch import create_scratch_dir, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as an empty string.

    The classifier is trained on the labelled documents in `sf_dir`, not on `docs`. Without labels, all rows are kept.
    """
    model = fit_quality(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return (
        score_quality(_pack_documents(docs), model)
        .filter(col("score") >= ACCEPT_SCORE)
        .select("document.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group. Rows with a null ID or no words are always kept."""
    return drop_near_duplicates(_pack_documents(docs)).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote or paraphrase a benchmark item. Rows with null or empty text are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return (
        find_contamination(_pack_documents(docs), benchmark_df)
        .filter(~col("contaminated"))
        .select("document.*")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in `text` and recompute `n_chars` for modified rows. No rows are dropped, and null text stays null."""
    document = col("document").withField("text", col("sanitized_text"))
    if "n_chars" in docs.columns:
        new_length = length("sanitized_text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(size("spans") > 0, new_length).otherwise(document.n_chars)
        )
    return (
        sanitize(_pack_documents(docs))
        .select(document.alias("document"))
        .select("document.*")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample distinct SentencePiece encodings for each row. Null or empty text yields a single empty encoding."""
    return sample_segmentations(docs, load_default_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("sentencepiece", encode_pieces),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and pack each row into a `document` struct so outputs cannot overwrite its columns."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
