"""Test batch tokenization and token hashing against regular expressions."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm.words import TokenizedTexts

TEXTS = st.lists(
    st.text("aB9é\x00 \t\n,\xa0“中😀", max_size=40), min_size=1, max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_regex_and_map_one_to_one_to_hashes(texts):
    tokenizer_patterns = {
        TokenizedTexts.between_blanks: r"[^\x20\x09-\x0D]+",
        TokenizedTexts.alphanumeric: "[aB9é😀]+|中",
    }
    for tokenize, pattern in tokenizer_patterns.items():
        tokenized = tokenize(pa.array(["cut off", *texts])[1:])
        expected = [
            (n, token)
            for n, text in enumerate(texts)
            for token in re.findall(pattern, text)
        ]
        tokens = tokenized.spellings().to_pylist()
        hashes = tokenized.hashes().tolist()
        assert list(zip(tokenized.owners(), tokens, strict=True)) == expected
        pairs = set(zip(tokens, hashes, strict=True))
        assert len(pairs) == len(set(tokens)) == len(set(hashes))
