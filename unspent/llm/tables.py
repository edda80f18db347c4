"""Readers for the corpus tables. Each is a Parquet file or directory named `<table>.parquet` in the data directory.

| Table | Columns used |
|---|---|
| `documents` | `doc_id`, `text`, and `lang` for training language identification |
| `labels` | `doc_id`, `quality` (0 or 1), `toxic` (0 or 1) |
| `benchmark` | `item_id`, `text`, and optionally `answer` |
| `pages` | `page_id`, `url`, `html` |
| `embeddings` | `vec_id`, `embedding` |
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from unspent.llm.subword_lattice import Vocabulary

TOKENIZER_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds` deterministic folds. A null id matches no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_label_holdout() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifiers."""
    return in_fold(0, 5)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for classifier training, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_label_holdout())


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` environment variable."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    return Vocabulary.load(os.path.join(model_dir, TOKENIZER_FILE))
