"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
)

from unspent.llm.decontamination import find_contamination
from unspent.llm.html_extraction import extract_main_text, fit_extractor
from unspent.llm.language import fit_languages, identify_language
from unspent.llm.near_duplicates import near_duplicate_groups
from unspent.llm.neighbours import nearest_neighbours
from unspent.llm.personal_data import PATTERNS, sanitize
from unspent.llm.quality import ACCEPT_SCORE, fit_quality, score_quality
from unspent.llm.repeated_passages import remove_repeated_passages
from unspent.llm.subword_sampling import sample_segmentations
from unspent.llm.tables import (
    load_default_vocabulary,
    is_label_holdout,
    in_fold,
    read_corpus_table,
    read_training_labels,
)
from unspent.llm.toxicity import fit_severity, score_severity


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate and markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(pages))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


# Compares all documents that share a shingle, so it suits small tables only. IDs must be unique and non-null.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER own, lead(word, 2) OVER own, lead(word, 3) OVER own,
                  lead(word, 4) OVER own) AS shingle
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(1, n_words - 4)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT reachable.doc_id, links.partner FROM reachable JOIN links ON links.doc_id = reachable.reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of the counted spans, all spans, and the masked text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitize(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(serialize_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        "sanitized_text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, highest overlap with a benchmark item, and matching items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    max_lcs_share = coalesce(array_max("matches.lcs_share"), lit(0.0)).alias(
        "lcs_share"
    )
    return find_contamination(documents, benchmark).select(
        "doc_id", "contaminated", max_lcs_share, "matches"
    )


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece encodings per document, with scores and a round-trip decoding check."""
    return sample_segmentations(
        read_corpus_table(spark, data_dir, "documents"), load_default_vocabulary()
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected toxicity severity, from 0 (harmless) to 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_severity(
        documents, read_training_labels(spark, data_dir), "toxic", grades_per_flag=3
    )
    return score_severity(documents, model).select(
        "doc_id", "toxic", "severity", "grade", "toxic_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        documents, fit_quality(documents, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= ACCEPT_SCORE).cast("int")
    return scored.select(
        "doc_id",
        is_label_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a passage with another, and remove passages that occur in an earlier document."""
    result = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    has_repeat = (col("is_source") | (col("removed_words") > 0)).alias("has_repeat")
    return result.select(
        "doc_id", has_repeat, "removed_words", "passages", "deduplicated_text"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, of each one whose `vec_id` is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on the two thirds of documents not held out."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    predictions = identify_language(
        documents, fit_languages(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
