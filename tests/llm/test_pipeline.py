"""End-to-end pipeline tests with injected cases. The low-quality text, email address and benchmark are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.support import (
    TextGenerator,
    collect_by_id,
    documents,
    labels,
    make_edge_case_documents,
    table,
)
from unspent.llm.__main__ import main
from unspent.llm.subword_sampling import decode
from unspent.llm.tables import load_default_vocabulary


def write_tables(spark, data_dir, docs, quality_labels, items):
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels(spark, "quality", quality_labels).write.parquet(f"{data_dir}/labels.parquet")
    items = table(
        spark, item_id=(range(len(items)), pa.int64()), text=(items, pa.string())
    )
    items.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    generator = TextGenerator(17)
    clean_texts = [generator.text(generator.randint(100, 200)) for _ in range(100)]
    item = generator.text(30)
    low_quality_texts = [
        generator.text(150).upper().replace(" ", "!! ") for _ in range(40)
    ]
    pii_context = generator.text(150)
    injected_texts = [
        low_quality_texts[0] + "!",
        clean_texts[3],
        generator.edited(clean_texts[4], 1),
        f"{generator.text(120)} {item}",
    ]
    injected_texts.append(f"{pii_context} a@example.org")
    data_dir = write_tables(
        spark,
        tmp_path,
        documents(spark, clean_texts + low_quality_texts + injected_texts),
        [1] * 100 + [0] * 40,
        [item],
    )
    encoded_df = corpus_pipeline.run_pipeline(spark, data_dir)
    decoded_texts = collect_by_id(
        decode(encoded_df, load_default_vocabulary()), "decoded_text"
    )
    assert decoded_texts == {
        **dict(enumerate(clean_texts)),
        144: f"{pii_context} [EMAIL]",
    }
    assert encoded_df.select("doc_id", "ids").distinct().count() == 3 * len(
        decoded_texts
    )


@pytest.mark.parametrize("rows, kept", [(0, 0), (100, 10)])
def test_stages_preserve_schema_for_edge_case_and_empty_inputs(
    spark, tmp_path, rows, kept
):
    data_dir = write_tables(
        spark, tmp_path, make_edge_case_documents(spark).limit(rows), [], [None]
    )
    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_df.dtypes and set(docs.collect()) <= set(
            input_df.collect()
        )
    assert (
        encode(spark, docs, data_dir).filter("sample = 1").count()
        == docs.count()
        == kept
    )


def test_cli_runs_single_query(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents(spark, ["some words"]), [], [])
    main(["quality_scores", data_dir, f"{data_dir}/scores"])
    assert spark.read.parquet(f"{data_dir}/scores").select(
        "doc_id", "score", "predicted"
    ).collect() == [(0, 0.5, 1)]
