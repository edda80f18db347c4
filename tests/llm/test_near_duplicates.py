"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import TextGenerator, documents, make_edge_case_documents
from tests.support import collect_rows
from unspent.llm.components import connected_components
from unspent.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def find_component_roots(num_nodes, edges):
    roots = list(range(num_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def brute_force_groups(texts):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    roots = find_component_roots(
        len(shingle_sets),
        (
            (i, j)
            for (i, a), (j, b) in pairs
            if a and 100 * len(a & b) >= 75 * len(a | b)
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with a large near-threshold cluster, a chain of edits, shared boilerplate, and edge cases."""
    generator = TextGenerator(2)
    original = generator.text(150)
    boilerplate = generator.text(60)
    chain = [generator.text(200)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 4))
    texts = [
        original,
        *(generator.edited(original, generator.randint(0, 9)) for _ in range(150)),
        *chain,
    ]
    texts += [
        f"{boilerplate} {generator.text(generator.randint(5, 40))}" for _ in range(60)
    ]
    texts += [generator.text(100) for _ in range(30)]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "A  b\tC",
        "a b c",
        "a b",
        "É b c",
        "é b c",
        "a\N{NBSP}b c",
    ]
    generator.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "method",
    [MinHashConfig(), MinHashConfig(hub_block_sets=4, block_sets=16)],
    ids=["whole", "in blocks"],
)
def test_groups_match_brute_force(spark, corpus, method):
    assert collect_rows(
        near_duplicate_groups(documents(spark, corpus), method)
    ) == brute_force_groups(corpus)


def test_groups_match_brute_force_with_broadcast_joins_disabled(
    spark, corpus, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("unspent.llm.joins.MAX_BROADCAST_ITEMS", -1)
    assert collect_rows(
        near_duplicate_groups(documents(spark, corpus))
    ) == brute_force_groups(corpus)


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_similarity_estimate_corrects_for_hash_collisions(bits):
    config = MinHashConfig(bits=bits)
    rng = np.random.default_rng(0)
    for overlap, similarity in ((0, 0), (200, 0.5), (300, 1)):
        hashes = rng.integers(2**63, size=(200, 600), dtype=np.uint64)
        batches = hashes[:, :300], hashes[:, 300 - overlap : 600 - overlap]
        first, second = (
            config.signatures(config.minima(list(batch))) for batch in batches
        )
        assert first.nbytes == 200 * 128 * bits / 8
        assert config.similarity(first, second).mean() == pytest.approx(
            similarity, abs=0.02
        )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = TextGenerator(3)
    edges = (
        [(node, node + 1) for node in range(60)]
        + [(199, node) for node in range(150, 199)]
        + [(70, 70)]
    )
    edges += [(rng.randrange(80, 150), rng.randrange(80, 150)) for _ in range(50)]
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(200, edges))
        if node != root
    ]
    assert (
        collect_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )


def test_deduplicates_edge_case_rows(spark):
    input_df = make_edge_case_documents(spark)
    groups = collect_rows(near_duplicate_groups(input_df).drop("n_shingles"))
    assert groups == [
        *[(None, None, True)] * 2,
        *((doc_id, doc_id, True) for doc_id in range(8)),
        *[(8, 7, False)] * 3,
    ]
    deduped_df = drop_near_duplicates(input_df.filter("NOT doc_id <=> 7"))
    assert deduped_df.columns == input_df.columns
    assert [doc_id for (doc_id,) in collect_rows(deduped_df.select("doc_id"))] == [
        None,
        None,
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        8,
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " "]])
def test_documents_without_words_are_not_grouped(spark, texts):
    assert collect_rows(near_duplicate_groups(documents(spark, texts))) == [
        (n, 0, n, True) for n in range(len(texts))
    ]
