"""Test contamination detection on documents containing exact and perturbed copies of synthetic benchmark items."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    TextGenerator,
    assert_adds_columns,
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    table,
)
from unspent.llm.arrays import lengths_to_offsets
from unspent.llm.decontamination import (
    ContaminationConfig,
    find_contamination,
    longest_common_subsequence,
)
from unspent.llm.latent_space import (
    Passages,
    fit_latent_index,
    compute_idf,
    build_windows,
)
from unspent.llm.text import TokenizedTexts, letters_and_digits


def benchmark(spark, texts, **extra_columns):
    return table(
        spark,
        item_id=(range(len(texts)), pa.int64()),
        text=(texts, pa.string()),
        **extra_columns,
    )


def perturb_text(generator, text, every):
    return " ".join(
        f"{generator.word()}x" if i % every == 1 else word
        for i, word in enumerate(text.split())
    )


def collect_matched_items(df):
    return {
        row.doc_id: [match.item_id for match in row.matches]
        for row in df.filter("contaminated").collect()
    }


@pytest.mark.parametrize(
    "rules",
    [ContaminationConfig(), ContaminationConfig(block_parts=300)],
    ids=["whole", "in blocks"],
)
def test_detects_all_perturbed_items_without_false_positives(spark, rules):
    generator = TextGenerator(6)
    items = [generator.text(generator.randint(16, 60)) for _ in range(700)] + [
        generator.text(500),
        generator.text(6),
    ]
    perturbations = [
        lambda item: item,
        lambda item: item.upper().replace(" ", ",\n"),
        lambda item: perturb_text(generator, item, every=5),
        lambda item: generator.edited(item, len(item.split()) // 8),
        lambda item: " ".join(item.split()[: max(16, len(item.split()) // 2)]),
    ]
    variants = [perturbations[i % 5](item) for i, item in enumerate(items)]
    texts = [
        f"{generator.text(generator.randint(0, 90))} {variant} {generator.text(generator.randint(0, 90))}"
        for variant in variants
    ]
    texts += [generator.text(300) for _ in range(200)]
    texts += [" ".join(reversed(item.split())) for item in items[:50]]
    texts += [
        f"{generator.text(50)} {' '.join(item.split()[:5])} {generator.text(50)}"
        for item in items[:50]
    ]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), rules
    )
    assert collect_matched_items(result_df) == {i: [i] for i in range(len(items))}


def test_detects_quote_from_any_offset_in_long_item(spark):
    generator = TextGenerator(27)
    words = [f"item{i}" for i in range(128)]
    quotes = [
        " ".join(words[start : start + size])
        for size in (13, 12)
        for start in range(116)
    ]
    texts = [f"{generator.text(40)} {quote} {generator.text(40)}" for quote in quotes]
    texts += [generator.text(300) for _ in range(400)]
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, [" ".join(words)])
    )
    assert collect_matched_items(result_df) == dict.fromkeys(range(116), [0])


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    generator = TextGenerator(7)
    question = generator.text(48)
    answer = "quolm vantry"
    paraphrase = " ".join(
        word if i % 12 < 7 else "other" for i, word in enumerate(question.split())
    )
    texts = [
        f"{paraphrase}. It is {answer.title()}.",
        f"{paraphrase}. Nobody knows.",
        f"{generator.text(48)} {answer}",
    ]
    benchmark_df = benchmark(spark, [question], answer=([answer], pa.string()))
    result_df = find_contamination(documents(spark, texts), benchmark_df)
    assert collect_by_id(result_df, "contaminated") == {0: True, 1: False, 2: False}
    (match,) = collect_by_id(result_df, "matches")[0]
    assert (match.lcs_share, match.answer_found) == (28 / 48, True)


def test_detects_item_quoted_by_most_documents(spark):
    item = TextGenerator(8).text(30)
    result_df = find_contamination(
        documents(spark, [item] * 50 + ["something else"]),
        benchmark(spark, [item, item]),
    )
    assert collect_matched_items(result_df) == dict.fromkeys(range(50), [0, 1])


def test_detects_item_in_cjk_text_without_spaces(spark):
    generator = TextGenerator(21)
    item = generator.ideographs(40)
    variants = [
        item,
        f"{item[:9]}{generator.ideographs(2)}{item[11:20]}，{item[21:30]}的{item[30:]}",
        item[::-1],
        "",
    ]
    texts = [
        generator.ideographs(100) + variant + generator.ideographs(100)
        for variant in variants
    ]
    assert collect_matched_items(
        find_contamination(documents(spark, texts), benchmark(spark, [item]))
    ) == {0: [0], 1: [0]}


def test_distributed_sketch_recovers_leading_singular_vectors(spark):
    generator = TextGenerator(9)
    items = [generator.text(30) for _ in range(6)]
    texts = [item for i, item in enumerate(items) for _ in range(3**i)]
    corpus_df = documents(spark, texts).select("text").repartition(4)
    item_tokens = TokenizedTexts(items, letters_and_digits())
    passages = Passages(
        item_tokens.hashes,
        lengths_to_offsets(item_tokens.counts)[:-1],
        item_tokens.counts,
    )
    index = fit_latent_index(corpus_df, passages, compute_idf(corpus_df), rank=2)
    identity = np.eye(index.weighting.width)
    groups = (*build_windows(TokenizedTexts(texts, letters_and_digits())), passages)
    matrices = [
        index.weighting.matrix(group).times_matrix(identity) for group in groups
    ]
    exact_basis = np.linalg.svd(
        np.vstack([matrix / np.linalg.norm(matrix) for matrix in matrices])
    ).Vh[:2]
    assert np.abs(exact_basis @ index.basis) == pytest.approx(np.eye(2), abs=0.02)


@settings(deadline=None)
@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_lcs_length_matches_dynamic_programming_reference(first, second):
    row = [0] * (len(second) + 1)
    for first_char in first:
        prev_row, row = row, [0]
        for j, second_char in enumerate(second):
            row.append(
                prev_row[j] + 1
                if first_char == second_char
                else max(row[-1], prev_row[j + 1])
            )
    assert longest_common_subsequence(list(first), list(second)) == row[-1]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    input_df = make_edge_case_documents(spark)
    texts = make_edge_case_rows()[1]
    items = [None, "", "x", texts[5][-200:], texts[7]]
    result_df = find_contamination(input_df, benchmark(spark, items))
    assert_adds_columns(result_df, input_df, "matches", "contaminated")
    assert sorted(
        row.doc_id or 0 for row in result_df.filter("contaminated").collect()
    ) == [0, 5, 7, 8, 8]


def test_empty_tables(spark):
    item = TextGenerator(10).text(20)
    assert find_contamination(documents(spark, []), benchmark(spark, [item])).isEmpty()
    assert collect_by_id(
        find_contamination(documents(spark, [item]), benchmark(spark, [])),
        "contaminated",
    ) == {0: False}
