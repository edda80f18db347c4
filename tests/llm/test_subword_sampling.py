"""Test sampled segmentations against exhaustive enumeration and the SentencePiece decoder."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    TextGenerator,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import collect_rows
from unspent.llm.subword_sampling import decode, sample_segmentations, sample_texts
from unspent.llm.tables import TOKENIZER_FILE, load_default_vocabulary

DRAWS = 20_000


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def enumerate_segmentations(text, vocabulary, alpha):
    """Map the token IDs of every possible segmentation to its probability."""
    piece_ids = {
        piece: piece_id for piece_id, piece in enumerate(vocabulary.pieces.to_pylist())
    }

    def segment(rest):
        ends = (end for end in range(1, len(rest) + 1) if rest[:end] in piece_ids)
        return (
            [
                (piece_ids[rest[:end]], *path)
                for end in ends
                for path in segment(rest[end:])
            ]
            if rest
            else [()]
        )

    segmentations = segment(f" {text}".encode())
    weights = np.exp(
        [
            alpha * vocabulary.log_probabilities[list(path)].sum()
            for path in segmentations
        ]
    )
    return dict(zip(segmentations, weights / weights.sum()))


def draw(texts, vocabulary, num_samples, alpha=1.0):
    """Return a list of (text index, token IDs, probability, inclusion probability) for each sample number."""
    seeds = np.random.default_rng(0).integers(2**64, size=len(texts), dtype=np.uint64)
    return [
        list(
            zip(
                rows,
                map(tuple, ids.to_pylist()),
                np.exp(log_probability),
                np.exp(log_inclusion),
            )
        )
        for rows, _, ids, log_probability, log_inclusion, _ in sample_texts(
            texts, seeds, vocabulary, num_samples, alpha
        )
    ]


def test_requesting_excess_samples_returns_every_segmentation_once(vocabulary):
    expected = enumerate_segmentations("to the", vocabulary, 1.0)
    rows = [
        row
        for sample in draw(["to the"], vocabulary, len(expected) + 5)
        for row in sample
    ]
    assert len(rows) == len(expected) > 20
    assert {ids: probability for _, ids, probability, _ in rows} == pytest.approx(
        expected
    )
    assert {inclusion for *_, inclusion in rows} == {1}


def test_distribution_matches_sampling_without_replacement(vocabulary):
    expected = enumerate_segmentations("in time", vocabulary, 0.2)
    first, second, third = draw(["in time"] * DRAWS, vocabulary, 3, alpha=0.2)
    assert all(len({a[1], b[1], c[1]}) == 3 for a, b, c in zip(first, second, third))
    first_counts, second_counts = (
        Counter(ids for _, ids, _, _ in sample) for sample in (first, second)
    )
    for ids, prob in expected.items():
        second_prob = sum(
            p * prob / (1 - p) for other, p in expected.items() if other != ids
        )
        assert (first_counts[ids] / DRAWS, second_counts[ids] / DRAWS) == pytest.approx(
            (prob, second_prob), abs=0.012
        )
    weighted_length = sum(
        len(ids) * prob / inclusion
        for _, ids, prob, inclusion in first + second + third
    )
    assert weighted_length / DRAWS == pytest.approx(
        sum(len(ids) * p for ids, p in expected.items()), rel=0.02
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(" ▁\n\rab<s>é"), min_size=1, max_size=5))
def test_sentencepiece_decodes_samples_to_original_text(vocabulary, library, texts):
    for sample in draw(texts, vocabulary, 3, alpha=0.3):
        assert all(library.decode(list(ids)) == texts[row] for row, ids, _, _ in sample)


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(spark, vocabulary):
    gen = TextGenerator(11)
    input_df = documents(
        spark, [gen.text(200)] * 2 + [gen.text(gen.randint(1, 300)) for _ in range(40)]
    )
    rows = collect_rows(sample_segmentations(input_df.coalesce(1), vocabulary))
    assert rows == collect_rows(
        sample_segmentations(input_df.repartition(7), vocabulary)
    )
    assert rows[0][2] not in (
        rows[3][2],
        collect_rows(sample_segmentations(input_df, vocabulary, seed=1))[0][2],
    )


def test_edge_case_documents_round_trip(spark, vocabulary):
    decoded = decode(
        sample_segmentations(make_edge_case_documents(spark), vocabulary), vocabulary
    ).collect()
    expected = Counter(
        (doc_id, text or "") for doc_id, text in zip(*make_edge_case_rows())
    )
    assert (
        Counter((row.doc_id, row.decoded_text) for row in decoded if row.sample == 1)
        == expected
    )
    assert {(row.doc_id, row.decoded_text) for row in decoded} == set(expected)
    assert [
        [row.sample for row in decoded if row.doc_id == doc_id] for doc_id in (0, 1, 5)
    ] == [[1], [1], [1, 2, 3]]
    assert all(row.round_trip and row.log_inclusion <= 0 for row in decoded)
    assert sample_segmentations(documents(spark, []), vocabulary).isEmpty()


def test_decode_skips_special_and_invalid_token_ids(spark, vocabulary, library):
    token_ids = [
        library.encode("Hello  wörld", add_bos=True),
        None,
        [],
        [None, -1, 10**6, *library.encode("a"), 3 + 0xFF],
    ]
    decoded = decode(
        spark.createDataFrame(enumerate(token_ids), "n int, ids array<int>"), vocabulary
    ).orderBy("n")
    assert [row.decoded_text for row in decoded.collect()] == [
        "Hello  wörld",
        None,
        "",
        "a\N{REPLACEMENT CHARACTER}",
    ]
