"""Tokenization of text batches into flat arrays of characters, words and word n-grams."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np

from unspent.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

NUM_CODE_POINTS = sys.maxunicode + 1
ASCII_SPACE = " \t\n\v\f\r"
# Inclusive code point ranges of the Unicode Han ideograph blocks.
IDEOGRAPH_RANGES = (
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x3FFFF),
)
# Flag bit above the code point range that marks an alphabet entry as a single-character token.
SINGLE_CHAR_TOKEN_FLAG = 1 << 21
_CACHED_POWERS = 1 << 19


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, each followed by a newline, and the offsets of the texts."""
    joined = "\n".join([*texts, ""])
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


def all_characters() -> np.ndarray:
    """Return every Unicode character, indexed by code point, for building lookup tables."""
    return np.arange(NUM_CODE_POINTS, dtype=np.uint32).view("U1")


@cache
def letters() -> np.ndarray:
    """Return a lowercasing alphabet of the letters and combining marks of all scripts.

    An alphabet is a lookup table that maps word characters' code points to positive values and all others to 0.
    """
    characters = all_characters()
    table = np.where(
        np.strings.isalpha(characters), characters.view(np.uint32), 0
    ).astype(np.uint32)
    marks = [
        code
        for code in range(0x300, 0x20000)
        if unicodedata.category(chr(code))[0] == "M"
    ]
    table[marks] = marks
    uppercase_codes = np.flatnonzero(np.strings.isupper(characters) & (table > 0))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table


@cache
def letters_and_digits() -> np.ndarray:
    """Return a case-insensitive alphanumeric alphabet. Ideographs are not space-delimited, so each is its own token."""
    characters = all_characters()
    table = np.where(
        np.strings.isdigit(characters), characters.view(np.uint32), letters()
    )
    for first, last in IDEOGRAPH_RANGES:
        table[first : last + 1] = np.arange(first, last + 1) | SINGLE_CHAR_TOKEN_FLAG
    return table


@cache
def all_but_space() -> np.ndarray:
    """Return an alphabet of all characters except ASCII whitespace. Only A-Z are lowercased."""
    table = np.arange(1, NUM_CODE_POINTS + 1, dtype=np.uint32)
    table[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    table[[ord(space) for space in ASCII_SPACE]] = 0
    return table


class RangeHasher:
    """Polynomial rolling hash over a sequence of positive integers. Hashes any range in constant time."""

    def __init__(self, values: np.ndarray):
        powers, self._inverse_powers = (
            _get_cached_powers()
            if len(values) <= _CACHED_POWERS
            else _compute_powers(len(values))
        )
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, powers[: len(values)], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of the values in each range, independent of the range's offset."""
        return mix64(
            (self._sums.take(ends) - self._sums.take(starts))
            * self._inverse_powers.take(starts)
        )


class TokenizedTexts:
    """A batch of tokenized texts. Tokens are maximal runs of `alphabet` characters, compared by 64-bit hash."""

    def __init__(self, texts: list[str], alphabet: np.ndarray):
        self.codes, self.text_starts = to_code_points(texts)
        self._values = alphabet.take(self.codes)
        boundaries = np.flatnonzero(np.diff(self._values > 0, prepend=False))
        if self._values.max(initial=0) >= SINGLE_CHAR_TOKEN_FLAG:
            pair_min, pair_max = (
                ufunc(self._values[:-1], self._values[1:])
                for ufunc in (np.minimum, np.maximum)
            )
            split_points = (
                np.flatnonzero((pair_min > 0) & (pair_max >= SINGLE_CHAR_TOKEN_FLAG))
                + 1
            )
            boundaries = np.sort(
                np.concatenate((boundaries, split_points, split_points))
            )
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token."""
        return self.hash_between(self.starts, self.ends)

    @cached_property
    def hash_between(self) -> RangeHasher:
        """A hasher for arbitrary character ranges."""
        return RangeHasher(self._values)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each token, and a mask of the n-grams that fit within their text."""
        num_tokens = len(self.starts)
        padded = np.concatenate((self.hashes, np.zeros(n, np.uint64)))
        combined = self.hashes.copy()
        for shift in range(1, n):
            combined *= GOLDEN_GAMMA
            combined += padded[shift : shift + num_tokens]
        return mix64(combined), np.arange(n, num_tokens + n) <= np.repeat(
            self.offsets[1:], self.counts
        )


def _compute_powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return np.cumprod(np.full(length, GOLDEN_GAMMA)), np.cumprod(
        np.full(length, inverse)
    )


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_CACHED_POWERS)
