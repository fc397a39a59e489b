import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stayline.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    pack_varints,
    unpack_varints,
)
from stayline.llm.fm_index import FMIndex, build_suffix_array
from stayline.llm.texts import ALPHANUMERIC, Words, chunks

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
SYMBOLS = st.sampled_from([1, 2, 3, 70_000])


@deterministic_settings
@given(st.lists(st.text("aZ9 _\né🙂")))
def test_words_and_char_spans_match_regex(texts):
    words = Words.split(pa.array(texts, pa.string()), ALPHANUMERIC)
    matches = [match for text in texts for match in re.finditer("[^ _\n]+", text)]
    assert words.strings().to_pylist() == [
        match[0].encode().lower() for match in matches
    ]
    indices = np.arange(len(matches))
    assert list(zip(*words.char_spans(indices, indices))) == [
        match.span() for match in matches
    ]


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "\0", "abcdefgh", "12345678"])).map("".join)
    )
)
def test_string_hashes_are_consistent_and_do_not_collide(strings):
    hashes = hash_strings(pa.array(strings, pa.string()))
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings)))


@deterministic_settings
@given(st.lists(st.text()))
def test_chunks_cover_each_text_exactly_once(texts):
    slices = chunks(pa.array(texts, pa.string()), 5)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


@deterministic_settings
@given(st.lists(SYMBOLS), st.integers(1, 30))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    text = [*symbols * repeats, 0]
    assert build_suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@deterministic_settings
@given(st.lists(SYMBOLS), st.integers(1, 30), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_locates_all_occurrences(symbols, repeats, phrase):
    text = symbols * repeats
    index = FMIndex(np.array(symbols * repeats, np.int32))
    query = np.array([symbol if symbol in text else 0 for symbol in phrase])
    (start,), (n_matches,) = index.search(query, np.array([0]), np.array([len(phrase)]))
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(start, start + n_matches))) == expected


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_varints_round_trip(rows):
    numbers = sum(rows, [])
    offsets = lengths_to_offsets(np.array([len(row) for row in rows], int))
    unpacked = unpack_varints(pack_varints(np.array(numbers, np.int64), offsets))
    assert [array.tolist() for array in unpacked] == [numbers, offsets.tolist()]
