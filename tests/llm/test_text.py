"""Test word tokenization against a reference regular expression."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from unspent.llm.text import TokenizedTexts, letters_and_digits


@settings(deadline=None)
@given(st.lists(st.text("aB7é顧客𠮷のは 。,🙂", max_size=20), min_size=1, max_size=5))
def test_tokens_are_single_ideographs_or_alphanumeric_runs(texts):
    tokens = TokenizedTexts(texts, letters_and_digits())
    joined = "\n".join(texts)
    expected = [re.findall("[顧客𠮷]|[aB7éのは]+", text) for text in texts]
    actual = [joined[start:end] for start, end in zip(tokens.starts, tokens.ends)]
    assert actual == sum(expected, []) and tokens.counts.tolist() == list(
        map(len, expected)
    )
    assert (
        len(set(actual))
        == len(set(tokens.hashes))
        == len(set(zip(actual, tokens.hashes)))
    )
