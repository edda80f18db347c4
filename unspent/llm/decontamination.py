"""Detect documents that quote or paraphrase benchmark items.

Each document window is compared with the items by cosine similarity in a latent semantic space (`latent_space`). The
context of each candidate is then verified by its longest common subsequence (LCS) with the item and by answer matching.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from unspent.llm.arrays import lengths_to_offsets
from unspent.llm.joins import (
    broadcast_if_small,
    materialize_small,
    text_key,
    with_lookup_column,
)
from unspent.llm.latent_space import (
    WINDOW_WORDS,
    Passages,
    fit_latent_index,
    compute_idf,
    build_windows,
)
from unspent.llm.tasks import rows_to_columns, map_text_chunks, to_python_strings
from unspent.llm.text import TokenizedTexts, letters_and_digits
from unspent.operators.frames import union_all
from unspent.sources.scratch import materialize

PART_WORDS = 64
CLOSING_WORDS = 4
MATCH_SCHEMA = (
    "key binary, item_id long, lcs_share double, answer_found boolean, cosine double"
)


class BenchmarkChunk(NamedTuple):
    """Word hashes of an item, or of one chunk of a long item. `answer_overlap` answer words are taken from `words`."""

    item_id: int | None
    words: list[int]
    answer: list[int]
    answer_overlap: int


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and search settings for contamination detection.

    A window is a candidate if its cosine similarity reaches `candidate_share` of a verbatim copy's. Its context is
    contaminated if it contains `lcs_share` of the item's words in order, `lcs_share_with_answer` of them plus the
    answer, or `quote_words` consecutive words. Items shorter than `min_words` are skipped because they could match by
    chance. The benchmark is searched in blocks of about `block_parts` chunks to bound memory use per task.
    """

    rank: int = 128
    candidate_share: float = 0.25
    lcs_share: float = 0.65
    lcs_share_with_answer: float = 0.45
    quote_words: int = 13
    min_words: int = 5
    block_parts: int = 1024


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add `matches` (`item_id`, `lcs_share`, `answer_found`, `cosine`; sorted by item) and `contaminated`.

    `benchmark` has `item_id`, `text` and optionally `answer`. A missing answer defaults to the item's last words, as
    in a completion task. Matching ignores case and punctuation and treats each ideograph as a word. Null or empty
    texts and items never match, and an empty benchmark flags no documents. Texts and items are never truncated.
    Document ids are not used, and duplicate rows get the same result. If a document matches an item more than once,
    only the best match is returned.
    """
    texts_df = documents.select("text")
    idf = compute_idf(texts_df)
    block_match_dfs = [
        materialize(_search_block(texts_df, chunks, idf, config), "block-matches")
        for chunks in _iter_benchmark_blocks(benchmark, config)
    ]
    matches_df = (
        union_all(block_match_dfs)
        if block_match_dfs
        else documents.sparkSession.createDataFrame([], MATCH_SCHEMA)
    )
    best_match = F.max(struct("item_id", "lcs_share", "answer_found", "cosine")).alias(
        "match"
    )
    per_item_df = matches_df.groupBy("key", "item_id").agg(best_match)
    per_text_df = per_item_df.groupBy("key").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    joined_df = with_lookup_column(
        documents,
        text_key(),
        broadcast_if_small(
            materialize_small(per_text_df, "matches"), F.size("matches")
        ),
    )
    return joined_df.withColumns(
        {"matches": coalesce("matches", array()), "contaminated": isnotnull("matches")}
    )


def longest_common_subsequence(first: list, second: list) -> int:
    """Return the LCS length using the bit-parallel algorithm: a bit per item of `first`, a step per item of `second`."""
    position_masks = {}
    for position, element in enumerate(first):
        position_masks[element] = position_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for element in second:
        if hits := unmatched & position_masks.get(element, 0):
            unmatched = (unmatched + hits | unmatched - hits) & full_mask
    return len(first) - unmatched.bit_count()


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: ContaminationConfig
) -> Iterator[list[BenchmarkChunk]]:
    # Adjacent chunks overlap so that any `quote_words` consecutive words fall within a single chunk.
    overlap = config.quote_words - 1
    stride = max(PART_WORDS - overlap, config.quote_words)

    def split_items(texts, answers, item_ids):
        chunks = []
        for words, answer, item_id in zip(
            _hash_words(texts),
            _hash_words(to_python_strings(answers)),
            item_ids.to_pylist(),
        ):
            num_starts = max(len(words) - overlap, 1)
            num_chunks = (
                ceil(num_starts / stride) if len(words) >= config.min_words else 0
            )
            for chunk_idx in range(num_chunks):
                chunk_words = words[
                    num_starts
                    * chunk_idx
                    // num_chunks : num_starts
                    * (chunk_idx + 1)
                    // num_chunks
                    + overlap
                ]
                fallback_answer = (
                    chunk_words[-CLOSING_WORDS:]
                    if not answer and chunk_idx == num_chunks - 1
                    else []
                )
                chunks.append(
                    BenchmarkChunk(
                        item_id,
                        chunk_words,
                        answer or fallback_answer,
                        len(fallback_answer),
                    )
                )
        return rows_to_columns(chunks, len(BenchmarkChunk._fields))

    answer = col("answer") if "answer" in benchmark.columns else lit(None)
    items_df = benchmark.select(
        "text", answer.cast("string").alias("answer"), col("item_id").cast("long")
    )
    schema = "item_id long, words array<long>, answer array<long>, answer_overlap int"
    chunks_df = materialize_small(
        map_text_chunks(items_df, split_items, schema).distinct(), "benchmark-parts"
    )
    num_blocks = ceil(chunks_df.count() / config.block_parts)
    for block_idx in range(num_blocks):
        if rows := chunks_df.filter(
            pmod(xxhash64(*chunks_df.columns), num_blocks) == block_idx
        ).collect():
            yield sorted(
                (BenchmarkChunk(*row) for row in rows), key=lambda chunk: chunk.words
            )


def _search_block(
    texts_df: DataFrame,
    chunks: list[BenchmarkChunk],
    idf: np.ndarray,
    config: ContaminationConfig,
) -> DataFrame:
    lengths = np.array([len(chunk.words) for chunk in chunks])
    hashes = np.concatenate([chunk.words for chunk in chunks]).view(np.uint64)
    index = fit_latent_index(
        texts_df,
        Passages(hashes, lengths_to_offsets(lengths)[:-1], lengths),
        idf,
        config.rank,
    )
    thresholds = config.candidate_share * np.sqrt(
        np.minimum(lengths / WINDOW_WORDS, WINDOW_WORDS / lengths)
    )

    def find_matches(texts, keys):
        words = TokenizedTexts(texts, letters_and_digits())
        matches = []
        for windows in build_windows(words):
            cosines = index.cosines(windows)
            text_indices = (
                np.searchsorted(words.offsets, windows.starts, side="right") - 1
            )
            for window_idx, chunk_idx in zip(
                *np.divmod(
                    np.flatnonzero(cosines >= thresholds.astype(np.float32)),
                    len(chunks),
                )
            ):
                chunk = chunks[chunk_idx]
                text_idx = text_indices[window_idx]
                start = max(
                    windows.starts[window_idx] - len(chunk.words),
                    words.offsets[text_idx],
                )
                lookahead = WINDOW_WORDS + 2 * len(chunk.words) + len(chunk.answer)
                end = min(
                    windows.starts[window_idx] + lookahead, words.offsets[text_idx + 1]
                )
                if match := _verify_match(
                    chunk, words.hashes[start:end].view(np.int64).tolist(), config
                ):
                    cosine = round(min(float(cosines[window_idx, chunk_idx]), 1), 3)
                    matches.append(
                        (keys[text_idx].as_py(), chunk.item_id, *match, cosine)
                    )
        return rows_to_columns(matches, 5)

    return map_text_chunks(
        texts_df.select("text", text_key().alias("key")), find_matches, MATCH_SCHEMA
    )


def _verify_match(
    chunk: BenchmarkChunk, context: list[int], config: ContaminationConfig
) -> tuple[float, bool] | None:
    """Return `(lcs_share, answer_found)` if `context` is contaminated by the chunk, otherwise None.

    The LCS is limited to a span of twice the chunk's length. Otherwise common words alone would match any long text.
    """
    size = len(chunk.words)
    starts = range(0, max(1, len(context) - size), max(1, size // 2))
    lcs_length = max(
        longest_common_subsequence(chunk.words, context[start : start + 2 * size])
        for start in starts
    )
    has_answer = bool(chunk.answer) and tuple(chunk.answer) in _ngram_set(
        context, len(chunk.answer)
    )
    is_paraphrase = (
        lcs_length - chunk.answer_overlap
        >= config.lcs_share_with_answer * (size - chunk.answer_overlap)
    )
    is_quoted = not _ngram_set(chunk.words, config.quote_words).isdisjoint(
        _ngram_set(context, config.quote_words)
    )
    is_similar = lcs_length >= max(
        config.lcs_share * size, min(size, 2 * config.min_words)
    )
    return (
        (lcs_length / size, has_answer)
        if is_similar or is_quoted or (has_answer and is_paraphrase)
        else None
    )


def _ngram_set(words: list[int], size: int) -> set[tuple[int, ...]]:
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def _hash_words(texts: list[str]) -> list[list[int]]:
    words = TokenizedTexts(texts, letters_and_digits())
    return [
        word_hashes.tolist()
        for word_hashes in np.split(words.hashes.view(np.int64), words.offsets[1:-1])
    ]
