from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sunledger.llm.documents import iter_slices
from sunledger.llm.tokens import Encoder
from sunledger.llm.words import Words
from tests.llm.corpora import words_of

FRAGMENTS = [
    *" \n\t\r\x0b\x0c\x00\x1c\x85  　.,'1aé日",
    "  ",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@settings(deadline=None)
@given(texts, st.integers(1, 5), st.booleans())
def test_shingle_hashes_match_iff_words_match(texts, width, keep_short):
    expected = []
    for words in map(words_of, texts):
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        expected.append(windows or [tuple(words)] * bool(words and keep_short))
    hashes, counts = Words([text.encode() for text in texts]).shingles(
        width, keep_short
    )
    all_windows = [window for windows in expected for window in windows]
    assert counts.tolist() == [len(windows) for windows in expected]
    assert (
        len(set(all_windows))
        == len(set(hashes.tolist()))
        == len(set(zip(all_windows, hashes.tolist())))
    )


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_fragment_encoding_matches_full_text_encoding(tokenizer_dir, file):
    tokenizer_json = Path(tokenizer_dir, file).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(texts)
    def assert_matches_reference(texts):
        ids, counts = encoder.encode([text.encode() for text in texts], 7)
        expected = [
            [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected

    assert_matches_reference()


def test_slices_are_size_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": [b"aaa", b"bbb", b"c" * 20, b"", b"d", b"eeeeee"]})
    assert [
        batch_slice.num_rows
        for batch_slice in iter_slices([batch, batch.slice(0, 0)], 6)
    ] == [2, 1, 2, 1]
