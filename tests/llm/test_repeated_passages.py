"""Test repeated passage detection against injected duplicates and brute force, and chaining against naive DP."""

from functools import partial
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tests.llm.support import (
    TextGenerator,
    assert_adds_columns,
    collect_by_id,
    documents,
    make_edge_case_documents,
)
from tests.support import get_physical_plan, collect_rows
from unspent.llm import crowds, openings, repeated_passages
from unspent.llm.arrays import (
    binary_values,
    is_member,
    lengths_to_offsets,
    encode_delta_varints,
    decode_delta_varints,
)
from unspent.llm.chaining import Anchor, align, score_chains, chains, passages
from unspent.llm.crowds import compute_paired_extension_bounds, compute_extension_bounds
from unspent.llm.openings import (
    hash_prefixes_at,
    find_candidate_spans,
    find_shared_spans,
)
from unspent.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from unspent.llm.shared_seeds import map_shared_seeds

ANCHORS = st.lists(
    st.builds(Anchor, st.integers(0, 150), st.integers(0, 150), st.integers(1, 20)),
    max_size=25,
)


@settings(deadline=None)
@given(ANCHORS.map(sorted))
def test_chain_scores_match_brute_force(anchors):
    expected = []
    for anchor in anchors:
        gains = [
            score
            - 0.1
            * (
                anchor.start
                - predecessor.end
                + anchor.source_start
                - predecessor.source_end
            )
            for predecessor, score in zip(anchors, expected)
            if predecessor.end <= anchor.start
            and predecessor.source_end <= anchor.source_start
        ]
        expected.append(anchor.length + 8 + max([0, *gains]))
    assert score_chains(anchors, 8, 0.1)[0] == pytest.approx(expected)
    assert (
        sorted(anchor for chain in chains(anchors, 8, 0.1, 40) for anchor in chain)
        == anchors
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-70, 70) | st.integers(-(2**63), 2**63 - 1)), min_size=1
    )
)
def test_delta_varints_round_trip(sequences):
    encoded = encode_delta_varints(
        lengths_to_offsets(list(map(len, sequences))),
        np.array(sum(sequences, []), np.int64),
    )
    offsets, values = decode_delta_varints(encoded[1:])
    assert [
        values[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == sequences[1:]


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_is_member_matches_set_membership(count):
    rng = np.random.default_rng(37)
    values = np.append(rng.integers(0, 2**64, 8000, np.uint64), np.uint64(0))
    members = rng.choice(values, count)
    assert is_member(values, members).tolist() == list(
        map(set(members.tolist()).__contains__, values.tolist())
    )
    assert is_member(values[:0], members).tolist() == []


def test_shared_seeds_match_brute_force(spark):
    gen, seed_index = TextGenerator(26), {}
    texts = [gen.text(gen.randint(0, 200), ["ba", "be"]) for _ in range(60)]
    ids = [gen.getrandbits(64) - 2**63 for _ in texts]
    for doc_id, words in zip(ids, map(str.split, texts)):
        for position, seed in enumerate(zip(words, words[1:], words[2:])):
            seed_index.setdefault(seed, []).append((doc_id, position))
    expected = [
        (*hit, len(dict(hits)), *min(hits))
        for hits in seed_index.values()
        if len(dict(hits)) > 1
        for hit in hits
    ]
    names = "doc_id", "position", "holders", "source_id", "source_position"
    df = documents(spark, texts, ids).repartition(5)
    schema = ", ".join(f"{name} long" for name in names)
    result = map_shared_seeds(
        df, 3, lambda shared: [shared[name] for name in names], schema
    )
    assert sorted(collect_rows(result)) == sorted(expected)


def test_large_group_sharing_only_lines_skips_pairwise_alignment(spark, monkeypatch):
    gen = TextGenerator(27)
    pair_counts = []
    original_aligned = repeated_passages._aligned
    words = gen.words(92)
    lines = [" ".join(words[start : start + 5]) for start in range(0, 90, 3)]
    # Each document in the group contains every seed of the passage, but in a different order.
    texts = [f" own{i} ".join(gen.sample(lines, len(lines))) for i in range(40)]
    texts += [" ".join(words), " ".join([*words[:45], "other", *words[46:]])]

    def spy_aligned(chains_df, *args):
        pair_counts.append(chains_df.select("doc_id", "source_id").distinct().count())
        return original_aligned(chains_df, *args)

    monkeypatch.setattr(repeated_passages, "_aligned", spy_aligned)
    monkeypatch.setattr("unspent.llm.crowds.TILE_ROWS", 30)
    removed = collect_by_id(
        remove_repeated_passages(documents(spark, texts)), "removed_words"
    )
    assert [removed[doc_id] for doc_id in range(len(texts))] == [0] * 41 + [92]
    assert sum(pair_counts) < 5 * len(texts)


def test_small_groups_sharing_only_lines_skip_pairwise_alignment(spark, monkeypatch):
    gen = TextGenerator(30)
    pairs = set()
    original_aligned = repeated_passages._aligned
    words = gen.words(122)
    lines = [" ".join(words[start : start + 8]) for start in range(0, 120, 6)]
    texts = [f" own{i} ".join(gen.sample(lines, len(lines))) for i in range(14)]
    texts += [" ".join(words), " ".join([*words[:45], "other", *words[46:]])]

    def spy_aligned(chains_df, *args):
        pairs.update(collect_rows(chains_df.select("doc_id", "source_id")))
        return original_aligned(chains_df, *args)

    monkeypatch.setattr(repeated_passages, "_aligned", spy_aligned)
    result = find_repeated_passages(documents(spark, texts))
    assert collect_rows(result.select("doc_id", "source_id", "start", "end")) == [
        (15, 14, 0, 122)
    ]
    assert len(pairs) < 3 * len(texts)


def test_paired_and_tiled_extension_bounds_match():
    rng = np.random.default_rng(31)
    common = rng.integers(0, 40, 64)
    noise = rng.integers(0, 80, (2, 60, 64))
    words, sources = np.where(
        rng.random((2, 60, 64)) < rng.random((2, 60, 1)) / 2, noise, common
    )
    rows, columns = np.indices((60, 60)).reshape(2, -1)
    expected = compute_extension_bounds(words, sources, 3, 16).reshape(3, -1)
    assert (
        compute_paired_extension_bounds(words[rows], sources[columns], 3, 16)
        == expected
    ).all() and len(set(expected[0])) > 30


@pytest.mark.parametrize("partitions", [1, 5], ids=["within a block", "across blocks"])
def test_spans_match_shared_text_boundaries_and_distinguish_copies_from_sources(
    spark, monkeypatch, partitions
):
    def make_text(prefix, length):
        return " ".join(f"{prefix}x{i}" for i in range(length))

    texts = [
        f"{make_text(f'before{i}', 40)} {make_text('shared', 60)} {make_text(f'after{i}', 40)}"
        for i in range(3)
    ]
    texts += [" ".join([make_text("refrain", 10)] * 9), make_text("alone", 90), ""]
    monkeypatch.setattr("unspent.llm.openings.BUCKET_OPENINGS", 500)
    df = documents(spark, texts).repartition(partitions)
    forward = find_shared_spans(df, 3, 38).toDF("doc_id", "forward", "copies")
    backward = find_shared_spans(
        df.join(forward, "doc_id").repartition(partitions), 3, 38, ["forward"]
    )
    starts = forward.select("doc_id", "forward.start", "copies.start")
    ends = backward.select("doc_id", "spans.end", "copies.end")
    assert sorted(map(tuple, starts.collect())) == [
        (0, [40], []),
        (1, [40], [40]),
        (2, [40], [40]),
    ]
    assert sorted(map(tuple, ends.collect())) == [
        (0, [100], []),
        (1, [100], [100]),
        (2, [100], [100]),
    ]


def test_waves_halve_peak_sketch_shuffle_size_without_changing_spans(
    spark, monkeypatch
):
    gen = TextGenerator(33)
    shuffle_sizes = []
    original_map_batches = openings.map_batches
    passage = gen.text(90)
    texts = [
        f"{gen.text(80)} {gen.edited(passage, 6) * (i % 2)} {gen.text(80)}"
        for i in range(40)
    ]
    df = documents(spark, [*texts, texts[1], texts[3]], [*range(40), 1, 1]).repartition(
        3
    )

    def spy_map_batches(*args):
        result = original_map_batches(*args)
        if "following" in result.columns:
            shuffle_sizes.append(
                result.agg(F.sum(octet_length("following"))).first()[0]
            )
        return result

    monkeypatch.setattr(openings, "map_batches", spy_map_batches)
    monkeypatch.setattr(openings, "BUCKET_OPENINGS", 500)
    spans = sorted(find_shared_spans(df, 3, 38).collect())
    assert max(shuffle_sizes) < 0.6 * sum(shuffle_sizes)
    monkeypatch.setattr(openings, "WAVES_PER_CORPUS", 1)
    assert spans == sorted(find_shared_spans(df, 3, 38).collect()) and shuffle_sizes[
        -1
    ] == sum(shuffle_sizes[:-1])
    assert [row.doc_id for row in spans] == list(range(1, 40, 2))


def test_smaller_blocks_increase_wave_count_without_changing_spans(spark, monkeypatch):
    gen = TextGenerator(35)
    wave_counts = []
    original_in_waves = openings.in_waves
    passage = gen.text(90)
    df = documents(
        spark, [f"{gen.text(80)} {passage * (i % 2)} {gen.text(80)}" for i in range(20)]
    )

    def spy_in_waves(build_wave, waves, purpose):
        wave_counts.append(waves)
        return original_in_waves(build_wave, waves, purpose)

    monkeypatch.setattr(openings, "in_waves", spy_in_waves)
    monkeypatch.setattr(openings, "BUCKET_OPENINGS", 500)
    spans = sorted(find_shared_spans(df, 3, 38).collect())
    monkeypatch.setattr(openings, "BLOCK_WORDS", 400)
    assert (
        spans == sorted(find_shared_spans(df, 3, 38).collect())
        and wave_counts[1] > wave_counts[0]
    )
    assert [row.doc_id for row in spans] == list(range(1, 20, 2))


def test_prefix_and_cluster_scratch_data_is_deleted_before_pair_screening(
    spark, monkeypatch, tmp_path
):
    gen = TextGenerator(30)
    scratch_names = set()
    original_best_pairs = repeated_passages.best_pairs
    words = gen.words(122)
    lines = [" ".join(words[start : start + 8]) for start in range(0, 120, 6)]
    texts = [f" own{i} ".join(gen.sample(lines, len(lines))) for i in range(14)] + [
        " ".join(words)
    ] * 2
    (tmp_path / "foreign").mkdir()
    monkeypatch.setattr(
        "unspent.sources.scratch.shared_folder", lambda spark: str(tmp_path)
    )

    def spy_best_pairs(*args):
        scratch_names.update(
            path.name.removeprefix("unspent-").rpartition("-")[0]
            for path in tmp_path.iterdir()
        )
        return original_best_pairs(*args)

    monkeypatch.setattr(repeated_passages, "best_pairs", spy_best_pairs)
    result = find_repeated_passages(documents(spark, texts))
    assert collect_rows(result.select("doc_id", "source_id", "start", "end")) == [
        (15, 14, 0, 122)
    ]
    assert "holders" in scratch_names and scratch_names.isdisjoint(
        {"openings", "spans", "seed-clusters"}
    )
    assert (tmp_path / "foreign").is_dir()


def test_screening_fetches_two_bytes_per_word(spark, monkeypatch):
    words_df = repeated_passages._words(documents(spark, [TextGenerator(36).text(70)]))
    hits_df = spark.createDataFrame(
        [(7, 0, 30, True)], f"{repeated_passages.USE_SCHEMA}, is_probe boolean"
    )
    spans_df = spark.createDataFrame([], "doc_id long, start int, end int")
    monkeypatch.setattr(repeated_passages, "map_batches", lambda df, *args: df)
    result = repeated_passages._with_contexts(
        words_df, spans_df, repeated_passages.RepeatedPassageConfig(), hits_df
    )
    assert [len(value) for value in result.drop("doc_id", "uses", "spans").first()] == [
        2 * 70
    ]


def test_words_far_from_shared_spans_are_not_stored(spark, monkeypatch):
    word_counts = []
    original_aligned = repeated_passages._aligned
    passage, *fillers = (
        " ".join(f"{prefix}x{i}" for i in range(900)) for prefix in "abcde"
    )
    texts = [
        f"{before} {passage} {after}" for before, after in (fillers[:2], fillers[2:])
    ]

    def spy_aligned(chains_df, words_df, config):
        word_counts.append(
            np.count_nonzero(binary_values(words_df.toArrow()["lower"], np.uint16)[1])
        )
        return original_aligned(chains_df, words_df, config)

    monkeypatch.setattr(repeated_passages, "_aligned", spy_aligned)
    result = find_repeated_passages(documents(spark, texts))
    assert collect_rows(result.select("doc_id", "start", "end", "identity")) == [
        (1, 900, 1800, 1)
    ]
    assert 2 * 900 < max(word_counts) < 2 * 1100


def test_group_exceeding_corpus_size_is_screened_in_waves_without_losing_pairs(
    spark, monkeypatch
):
    wave_sizes = []
    original_map_groups = crowds.map_groups
    config = repeated_passages.RepeatedPassageConfig()
    hits_df = spark.range(60).select(
        lit(7).cast("long").alias("seed"), col("id").alias("doc_id")
    )
    hits_df = hits_df.withColumn("position", lit(30))
    words_df = repeated_passages._words(
        documents(spark, [TextGenerator(34).text(70)] * 60)
    )
    spans_df = spark.createDataFrame([], "doc_id long, start int, end int")

    def spy_map_groups(groups, *args):
        wave_sizes.append(sum(row["count"] for row in groups.count().collect()))
        return original_map_groups(groups, *args)

    monkeypatch.setattr(crowds, "map_groups", spy_map_groups)
    monkeypatch.setattr(crowds, "TILE_ROWS", 10)
    monkeypatch.setattr(crowds, "MIN_WAVE_ROWS", 1)
    with_contexts = partial(
        repeated_passages._with_contexts, words_df, spans_df, config
    )
    pairs = crowds.find_candidate_pairs(
        hits_df, hits_df, with_contexts, config, 300 * crowds.CORPUS_BYTES_PER_ROW
    )
    assert sorted(collect_rows(pairs.select("source_id", "doc_id"))) == list(
        combinations(range(60), 2)
    )
    assert max(wave_sizes) < 0.6 * sum(wave_sizes)


def test_small_span_table_is_joined_without_shuffling_documents(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spans_df = spark.createDataFrame(
        [(1, 70, 130), (1, 0, 60)], "doc_id long, start int, end int"
    )
    joined = repeated_passages._with_spans(spark.range(2).toDF("doc_id"), spans_df)
    assert "SortMergeJoin" not in get_physical_plan(joined)
    assert collect_by_id(joined, "spans") == {0: [], 1: [(0, 60), (70, 130)]}


def test_chain_flanks_are_aligned_only_if_they_could_extend_the_passage():
    words, chain = np.arange(80), [Anchor(10, 10, 58)]
    sparse_matches = np.where(
        (words >= 10) & (words < 70) | (words % 5 == 2), words, -1
    )
    assert align(words, sparse_matches, chain, 3) == [Anchor(10, 10, 60)]
    shifted = np.concatenate(([-1] * 10, words[10:70], [-1], words[70:73]))
    assert align(words, shifted, chain, 3) == [Anchor(10, 10, 60), Anchor(70, 71, 3)]


def test_source_span_is_preserved_when_copy_has_frequent_seeds(spark, monkeypatch):
    words = TextGenerator(32).words(60)
    # The second document repeats each seed of the passage with a different continuation.
    variants = " ".join(
        f"{' '.join(words[start : start + 3])} own{start}" for start in range(58)
    )
    df = documents(spark, [" ".join(words)], [0]).union(
        documents(spark, [f"{' '.join(words)} {variants}"], [1])
    )
    monkeypatch.setattr("unspent.llm.openings.MAX_SKETCHES", 1)
    spans = {row.doc_id: row for row in find_shared_spans(df, 3, 38).collect()}
    assert all(
        span.start == 0 and span.end >= 60
        for span in (spans[0].spans[0], spans[1].copies[0])
    )


def test_texts_that_share_only_short_phrases_are_not_aligned(spark, monkeypatch):
    gen = TextGenerator(28)
    pairs = set()
    original_aligned = repeated_passages._aligned
    phrases = [f"one{i} two{i} three{i}" for i in range(30)]
    # The phrases are as dense as the seeds of a passage, but no two documents share a pair of adjacent phrases.
    texts = [
        " ".join(phrases[i * step % 29] for i in range(29)) for step in range(1, 20)
    ]
    words = gen.words(51)
    texts += [
        " ".join(words),
        " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words)),
    ]

    def spy_aligned(chains_df, *args):
        pairs.update(collect_rows(chains_df.select("doc_id", "source_id")))
        return original_aligned(chains_df, *args)

    monkeypatch.setattr(repeated_passages, "_aligned", spy_aligned)
    monkeypatch.setattr("unspent.llm.openings.BUCKET_OPENINGS", 500)
    result = find_repeated_passages(documents(spark, texts).repartition(5))
    assert collect_rows(result.select("doc_id", "source_id", "start", "end")) == [
        (20, 19, 0, 51)
    ]
    assert pairs == {(20, 19)}


@pytest.mark.parametrize("cost", [1, 2, 3, 4])
def test_candidate_spans_cover_all_passages_of_random_alignments(cost):
    gen, num_checked = TextGenerator(29), 0
    for _ in range(1500):
        sequences, anchors, word_ids = ([], []), [], iter(range(1, 10_000))
        for _ in range(30):
            run = [
                next(word_ids)
                for _ in range(
                    gen.randint(1, gen.choice([2 * cost - 1, 2 * cost, 3 * cost]))
                )
            ]
            anchors.append(Anchor(*map(len, sequences), len(run)))
            for seq, gap in zip(
                sequences, gen.choice([(1, 1)] * 12 + [(0, 1), (1, 0), (2, 2), (0, 3)])
            ):
                seq += run + [next(word_ids) for _ in range(gap)]
        aligned_passages = list(passages(anchors, cost / (cost + 1), 16))
        hashes = [
            hash_prefixes_at(np.array(seq, np.uint64), np.arange(len(seq)), cost)
            for seq in sequences
        ]
        for seq_hashes, other_hashes, offset in ((*hashes, 0), (*hashes[::-1], 2)):
            starts, ends = find_candidate_spans(
                np.flatnonzero(np.isin(seq_hashes, other_hashes).any(axis=0)), cost, 20
            )
            for start, end in (
                passage[offset : offset + 2] for passage in aligned_passages
            ):
                assert end - start < 20 or ((starts <= start) & (end <= ends)).any()
                num_checked += end - start >= 20
    assert num_checked > 1500


def test_short_passage_is_not_truncated_after_long_passage_and_spurious_matches():
    positions = np.concatenate(
        (np.arange(915), np.arange(4560, 4900, 40), np.arange(4928, 4977))
    )
    starts, ends = find_candidate_spans(positions, 3, 38)
    assert starts.tolist() == [0, 4928] and ends[-1] >= 4982


def find_verbatim_repeats(texts, ngram_size=50):
    """Return (doc_id, position) for every word in an n-gram that also occurs in an earlier document."""
    first_doc_ids, repeated = {}, set()
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_ids.setdefault(
                    tuple(words[start : start + ngram_size]), doc_id
                )
                < doc_id
            ):
                repeated |= {
                    (doc_id, position) for position in range(start, start + ngram_size)
                }
    return repeated


def test_finds_all_verbatim_repeats_without_flagging_clean_documents(spark):
    gen = TextGenerator(14)
    shared = [gen.text(gen.choice([40, 50, 51, 80, 400])) for _ in range(25)]
    # Build a passage from boilerplate phrases that each appear separately in an earlier document.
    phrases = [gen.text(30) for _ in range(12)]
    words = " ".join(phrases).split()
    texts = [
        f"{gen.text(30)} {' '.join(words[start : start + 30])} end{start}"
        for start in range(0, 340, 10)
    ]
    shared.append(" ".join(words))
    for i in range(150):
        parts = [f"{gen.text(gen.randint(0, 90))} own{i}"]
        parts += [
            f"{part} own{i} {gen.text(40)} own{i}" for part in gen.sample(shared, i % 3)
        ]
        texts.append(" ".join(parts))
    texts += [texts[-1], "again " * 60, "again " * 700]
    spans = collect_rows(
        find_repeated_passages(documents(spark, texts)).select("doc_id", "start", "end")
    )
    covered = {
        (doc_id, position)
        for doc_id, start, end in spans
        for position in range(start, end)
    }
    expected = find_verbatim_repeats(texts)
    assert expected <= covered and len(covered) < 1.01 * len(expected)
    assert {doc_id for doc_id, _ in covered} == {doc_id for doc_id, _ in expected}


def test_edited_copies_are_aligned_across_gaps(spark):
    gen = TextGenerator(15)
    passage = gen.text(300)
    texts = [passage] + [
        f"{gen.text(100)} {gen.edited(passage, 15)} {gen.text(100)}" for _ in range(30)
    ]
    result = remove_repeated_passages(documents(spark, texts))
    removed = collect_by_id(result, "removed_words")
    assert removed.pop(0) == 0 and all(
        285 <= count <= 315 for count in removed.values()
    )
    assert all(
        0.75 <= match.identity < 1 for match in collect_by_id(result, "passages")[1]
    )


def test_finds_short_passages_down_to_minimum_identity(spark):
    gen, texts, expected = TextGenerator(24), [], []
    for length in (50, 51, 60, 70, 80):
        for edit_interval in (4, 5, 6, 8, 10):
            words = gen.words(length)
            edit_positions = range(edit_interval - 1, length - 3, edit_interval)
            copy = [
                "other" if i in edit_positions else word for i, word in enumerate(words)
            ]
            expected.append((len(texts) + 1, len(texts), 1, length + 1))
            texts += [" ".join(words), f"opening {' '.join(copy)} closing"]
    result = find_repeated_passages(documents(spark, texts))
    assert (
        sorted(collect_rows(result.select("doc_id", "source_id", "start", "end")))
        == expected
    )


def test_finds_boilerplate_passage_regardless_of_where_its_lines_first_occur(spark):
    gen = TextGenerator(25)
    words = gen.words(90)
    texts = [
        f"{gen.text(40)} {' '.join(words[start : start + 30])} end{start}"
        for start in range(0, 70, 10)
    ]
    # These documents contain all the lines contiguously, but in reverse order, so they form no matching passage.
    for size in (9, 15, 30):
        texts.append(
            " ".join(
                " ".join(words[start : start + size + 2])
                for start in range(90 - size, -1, -size)
            )
        )
    texts += [" ".join(words), " ".join([*words[:45], "other", *words[46:]])]
    removed = collect_by_id(
        remove_repeated_passages(documents(spark, texts)), "removed_words"
    )
    assert (removed[len(texts) - 2], removed[len(texts) - 1]) == (0, 90)


def test_finds_verbatim_run_within_low_identity_copy(spark):
    words = TextGenerator(18).words(500)
    edited = [
        word if 220 <= i < 275 or i % 3 else "other" for i, word in enumerate(words)
    ]
    result = find_repeated_passages(
        documents(spark, [" ".join(words), " ".join(edited)])
    )
    assert collect_rows(result.select("doc_id", "start", "end", "identity")) == [
        (1, 220, 276, 1)
    ]


def test_preserves_first_occurrence_and_long_insertion(spark):
    gen = TextGenerator(16)
    first = gen.text(70)
    second = gen.text(70)
    inserted = " ".join(f"new{i}" for i in range(30))
    texts = [
        f"{first} {second}",
        f"🙂 Opening: {first.upper()}. {inserted}\n{second}! Closing.",
        gen.text(100),
    ]
    result = remove_repeated_passages(documents(spark, texts))
    assert collect_rows(
        result.select("doc_id", "is_source", "removed_words", "deduplicated_text")
    ) == [
        (0, True, 0, texts[0]),
        (1, False, 140, f"🙂 Opening: . {inserted}\n! Closing."),
        (2, False, 0, texts[2]),
    ]


def test_removes_passage_from_cjk_text_without_spaces(spark):
    gen = TextGenerator(22)
    passage = gen.ideographs(120)
    before = gen.ideographs(30) + "abc"
    after = "12" + gen.ideographs(30)
    texts = [gen.ideographs(10) + passage, before + passage + after]
    assert collect_by_id(
        remove_repeated_passages(documents(spark, texts)), "deduplicated_text"
    ) == {
        0: texts[0],
        1: before + after,
    }


def test_handles_edge_case_documents(spark):
    input_df = make_edge_case_documents(spark)
    result = remove_repeated_passages(input_df)
    assert_adds_columns(
        result, input_df, "passages", "is_source", "removed_words", "deduplicated_text"
    )
    changed = result.filter("NOT deduplicated_text <=> text").select(
        "doc_id", "removed_words", "deduplicated_text"
    )
    assert collect_rows(changed) == [(8, 80, "")] * 2


@pytest.mark.parametrize("texts", [[], [None, "", "two words"]])
def test_input_without_seeds_is_unchanged(spark, texts):
    assert collect_by_id(
        remove_repeated_passages(documents(spark, texts)), "deduplicated_text"
    ) == dict(enumerate(texts))
