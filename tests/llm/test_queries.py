"""Test the built-in queries on full data directories against SQL and brute-force references."""

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_by_id, documents
from tests.support import collect_rows
from unspent.llm import queries
from unspent.llm.arrays import lists_to_matrix


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


def assert_groups_match_sql(spark, input_dir):
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(input_dir / "documents.parquet"))
        expected = connection.sql(queries.NEAR_DUPLICATES_SQL).to_arrow_table()
    result = queries.near_duplicates(spark, str(input_dir)).toArrow()
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert collect_rows(result) == collect_rows(expected) and not all(
        result["kept"].to_pylist()
    )


def test_near_duplicate_groups_match_all_pairs_sql(spark, data_dir):
    assert_groups_match_sql(spark, data_dir)


def test_short_texts_and_transitive_matches_at_threshold_match_all_pairs_sql(
    spark, tmp_path
):
    chain = [
        " ".join(f"w{position}" for position in range(start, start + 11))
        for start in (0, 1, 2, 4)
    ]
    texts = [
        None,
        "",
        " \v",
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
        *chain,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_groups_match_sql(spark, tmp_path)


def test_documents_containing_benchmark_items_are_flagged_as_contaminated(
    spark, data_dir
):
    items = [
        item.lower()
        for item in pq.read_table(data_dir / "benchmark.parquet")["text"].to_pylist()
    ]
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    expected_ids = [
        row["doc_id"]
        for row in rows
        if any(map((row["text"] or "").lower().count, items))
    ]
    contaminated = collect_by_id(
        queries.benchmark_contamination(spark, str(data_dir)), "contaminated"
    )
    assert expected_ids and all(contaminated[doc_id] for doc_id in expected_ids)


def test_nearest_embeddings_recall_is_at_least_90_percent(spark, data_dir):
    table = pq.read_table(data_dir / "embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = lists_to_matrix(table["embedding"]).astype(float)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest = zip(ids, ids[np.argsort(-scores)[:, :20]])
    expected = {
        (query_id, vec_id)
        for query_id, neighbors in nearest
        if query_id % 20 == 0
        for vec_id in neighbors
    }
    actual = collect_rows(
        queries.nearest_embeddings(spark, str(data_dir)).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )
