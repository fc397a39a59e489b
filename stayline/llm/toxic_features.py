"""Dense text feature extraction for the toxicity model."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from stayline.llm.arrays import (
    hash_slices,
    hash_strings,
    to_list_array,
    lookup_sorted,
    mix64,
    get_row_indices,
    translate_bytes,
    unpack_binary,
)
from stayline.llm.texts import (
    ALPHANUMERIC,
    BATCH_BYTES,
    Words,
    build_byte_class_table,
    chunks,
    ngram_hashes,
)

# Small English seed lexicons. Terms in other languages are mined from the labelled data.
INSULTS = """idiot idiots idiotic stupid moron morons imbecile dumb fool loser losers pathetic
    worthless useless disgusting scum trash garbage filth jerk creep freak clown ugly""".split()
PROFANITY = "fuck fucking fucker shit bullshit bitch bastard asshole dick crap damn piss".split()
THREATS = "kill murder stab shoot strangle hurt die hate".split()
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    """you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre
    tú usted ustedes vosotros""".split()
)

STEM_BYTES = 4
PROXIMITY_WINDOW_WORDS = 5
# Minimum strength for a mined term to count as clearly abusive.
STRONG_TERM_THRESHOLD = 0.6

_LEXICONS = ("insult", "profanity", "threat", "mined_word", "mined_stem", "abuse")
FEATURES = (
    *(
        f"{name}_{metric}"
        for name in _LEXICONS
        for metric in ("density", "total", "peak")
    ),
    "second_person_density",
    "second_person_proximity",
    "addressed_abuse_density",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_density",
    "spelled_out_rate",
    "stretched_letter_rate",
    "log_words",
)

_SMALL, _CAPITAL, _DIGIT, _EXCLAMATION, _PUNCTUATION = range(1, 6)
_BYTE_CLASSES = build_byte_class_table("[a-z]", "[A-Z]", "[0-9]", "[!?]", "[!-~]")
_IS_MASK_CHAR = np.frombuffer(build_byte_class_table("[@$!*]"), bool)
# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi").lower()


@dataclass(frozen=True)
class Terms:
    """Deobfuscated words. ``codes`` index into the distinct ``words`` and their ``stems``."""

    spelled: Words
    disguised: np.ndarray
    codes: np.ndarray
    words: np.ndarray
    stems: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        parts = Words.split(texts, ALPHANUMERIC, lower=False)
        data = parts.data
        starts = parts.starts
        ends = parts.ends
        # One or two mask characters between letters, as in "id!ot", do not end a word.
        is_continuation = np.zeros(len(starts), bool)
        is_masked = _IS_MASK_CHAR[data[ends[:-1]]] & _IS_MASK_CHAR[data[starts[1:] - 1]]
        is_continuation[1:] = is_masked & (starts[1:] - ends[:-1] <= 2)
        raw_words = Words(
            data,
            parts.text_offsets,
            starts[~is_continuation],
            ends[~np.roll(is_continuation, -1)],
        )

        classes = translate_bytes(data, _BYTE_CLASSES)
        is_letter = (classes == _SMALL) | (classes == _CAPITAL)
        digits = np.flatnonzero(classes == _DIGIT)
        substitutions = np.append(
            starts[is_continuation],
            digits[is_letter[digits - 1] | is_letter[digits + 1]],
        )
        is_obfuscated = np.zeros(len(raw_words.starts), bool)
        is_obfuscated[np.searchsorted(raw_words.starts, substitutions, "right") - 1] = (
            True
        )

        normalized = replace(raw_words, data=translate_bytes(data, _LEETSPEAK_TABLE))
        encoded = normalized.strings().dictionary_encode()
        vocab_bytes, bounds = unpack_binary(encoded.dictionary)
        stem_ends = np.minimum(bounds[1:], bounds[:-1] + STEM_BYTES)
        stems = mix64(hash_slices(vocab_bytes, bounds[:-1], stem_ends))
        words = hash_strings(encoded.dictionary)
        return cls(raw_words, is_obfuscated, encoded.indices.to_numpy(), words, stems)


def family_of(texts: pa.Array) -> pa.Array:
    """Compute a MinHash over each text's word trigrams. Near-duplicates usually share it."""
    words = Words.split(texts, ALPHANUMERIC)
    trigram_hashes = ngram_hashes(words.hashes(), words.offsets, 3).view(np.int64)
    min_hashes = np.zeros(len(texts), np.int64)
    has_words = np.diff(words.offsets) > 0
    min_hashes[has_words] = np.minimum.reduceat(
        trigram_hashes, words.offsets[:-1][has_words]
    )
    return pa.array(min_hashes)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies of words and stems per ``cell`` (an ID below 256)."""
    for batch in batches:
        for chunk in chunks(batch["text"], BATCH_BYTES):
            terms = Terms.of(batch["text"][chunk])
            cells = batch["cell"][chunk].to_numpy()
            row_indices = get_row_indices(terms.spelled.offsets)
            for hashes in (terms.words, terms.stems):
                unique_hashes, inverse = np.unique(hashes, return_inverse=True)
                postings, _ = np.unique(
                    inverse[terms.codes] << 32 | row_indices, return_counts=True
                )
                keys, n = np.unique(
                    postings >> 32 << 8 | cells[postings & 0xFFFFFFFF],
                    return_counts=True,
                )
                term_hashes = unique_hashes[keys >> 8].view(np.int64)
                yield pa.record_batch(
                    {"term": term_hashes, "cell": keys & 0xFF, "n": n}
                )


def _distances_to_nearest_marked(
    marked: np.ndarray, queries: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return each query word's distance to the nearest other marked word in the same text."""
    distances = np.full(len(queries), np.inf)
    if len(marked):
        for indices in (
            np.searchsorted(marked, queries) - 1,
            np.searchsorted(marked, queries, "right"),
        ):
            nearest = marked[indices.clip(0, len(marked) - 1)]
            is_valid = (row_indices[nearest] == row_indices[queries]) & (
                nearest != queries
            )
            distances = np.minimum(
                distances, np.where(is_valid, np.abs(nearest - queries), np.inf)
            )
    return distances


def dense_features(
    mined: np.ndarray, strengths: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Compute ``FEATURES`` per text, given the sorted ``mined`` term hashes and their strengths."""
    terms, n_texts = Terms.of(texts), len(texts)
    raw_words = terms.spelled
    row_indices = get_row_indices(terms.spelled.offsets)
    n_words = np.maximum(np.diff(raw_words.offsets), 1)

    def match_lexicon(lexicon: list[str]) -> np.ndarray:
        return np.isin(terms.words, hash_strings(pa.array(lexicon)))

    def sum_by_text(
        positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices[positions], weights, n_texts)

    def max_by_text(positions: np.ndarray, weights: np.ndarray) -> np.ndarray:
        maxima = np.zeros(n_texts)
        np.maximum.at(maxima, row_indices[positions], weights)
        return maxima

    def compute_byte_rate(mask: np.ndarray) -> np.ndarray:
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), raw_words.text_offsets))
        return counts / np.diff(raw_words.text_offsets)

    lexicons = [
        match_lexicon(INSULTS),
        match_lexicon(PROFANITY),
        match_lexicon(THREATS),
    ]
    lexicons += [
        lookup_sorted(mined, strengths, hashes) for hashes in (terms.words, terms.stems)
    ]
    lexicons.append(np.max(lexicons, axis=0) >= STRONG_TERM_THRESHOLD)
    features = {}
    for name, strength in zip(_LEXICONS, lexicons):
        positions = np.flatnonzero((strength > 0)[terms.codes])
        weights = strength[terms.codes[positions]].astype(np.float64)
        features[f"{name}_total"] = sum_by_text(positions, weights)
        features[f"{name}_density"] = sum_by_text(positions, weights) / n_words
        features[f"{name}_peak"] = max_by_text(positions, weights)

    abuse_positions = np.flatnonzero(lexicons[-1][terms.codes])
    pronoun_positions = np.flatnonzero(match_lexicon(SECOND_PERSON)[terms.codes])
    distances = _distances_to_nearest_marked(
        pronoun_positions, abuse_positions, row_indices
    )
    data = raw_words.data
    classes = translate_bytes(raw_words.data, _BYTE_CLASSES)
    is_one_byte = raw_words.ends - raw_words.starts == 1
    is_spelled_out = (
        is_one_byte[:-2]
        & is_one_byte[1:-1]
        & is_one_byte[2:]
        & (row_indices[:-2] == row_indices[2:])
    )
    is_elongated = (
        (classes[2:] == _SMALL) & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    )
    features |= {
        "second_person_density": sum_by_text(pronoun_positions) / n_words,
        "second_person_proximity": max_by_text(abuse_positions, 1 / distances),
        "addressed_abuse_density": sum_by_text(
            abuse_positions[distances <= PROXIMITY_WINDOW_WORDS]
        )
        / n_words,
        "capital_rate": compute_byte_rate(classes == _CAPITAL),
        "punctuation_rate": compute_byte_rate(classes >= _EXCLAMATION),
        "exclamation_rate": compute_byte_rate(classes == _EXCLAMATION),
        "obfuscation_rate": sum_by_text(np.flatnonzero(terms.disguised)) / n_words,
        "obfuscated_abuse_density": sum_by_text(
            abuse_positions[terms.disguised[abuse_positions]]
        )
        / n_words,
        "spelled_out_rate": sum_by_text(np.flatnonzero(is_spelled_out)) / n_words,
        "stretched_letter_rate": compute_byte_rate(is_elongated),
        "log_words": np.log(n_words),
    }
    matrix = np.column_stack([features[name] for name in FEATURES])
    return to_list_array(matrix.ravel(), np.arange(n_texts + 1) * len(FEATURES))
