import os
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import AddedToken, Tokenizer
from tokenizers.models import BPE, WordLevel
from tokenizers.normalizers import NFC
from tokenizers.pre_tokenizers import ByteLevel

from stayline.llm import bpe
from stayline.llm.queries import load_corpus_tokenizer
from stayline.operators.bounded import create_local_dataframe
from tests.llm.samples import assert_rows, documents, edge_case_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\x1c\x00\x7f\x85 ᠎  　aZ7.,!'éà漢🙂",
    *("  ", "'s", "'ll", "the", "é", "<|endoftext|>", "<|end"),
]


def _edge_case_texts(n: int) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 20)))
        for _ in range(n)
    ]


@pytest.fixture(scope="module")
def tokenizer():
    return load_corpus_tokenizer()


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    texts = _edge_case_texts(5000)
    words, offsets = bpe.split_words(pa.array(texts))
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(words.cast("string").to_pylist())
    ]
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert sum(ids[start:end], []) == tokenizer.encode(text).ids, repr(text)


@pytest.mark.parametrize("broadcast_words", [0, 20_000])
def test_encode_matches_reference_tokenizer_and_round_trips(
    spark, tokenizer, broadcast_words
):
    long_text = " ".join(f"w{n} w{n}" for n in range(25_000))
    rows = [*enumerate([*_edge_case_texts(200), long_text]), *edge_case_rows()]
    encoded_df = bpe.encode(documents(spark, rows), tokenizer, broadcast_words)
    assert_rows(
        encoded_df.withColumn("text", bpe.decode(col("ids"), tokenizer)),
        [
            (doc_id, tokenizer.encode(text or "").ids, text or "")
            for doc_id, text in rows
        ],
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, tokenizer):
    rng = random.Random(8)
    rows = [
        rng.choices([*range(300), 50_256, 60_000], k=rng.randint(0, 9))
        for _ in range(500)
    ]
    ids_df = create_local_dataframe(
        spark, enumerate([*rows, None]), "n int, ids array<int>"
    )
    decoded_df = ids_df.select("n", bpe.decode(col("ids"), tokenizer))
    assert_rows(
        decoded_df,
        enumerate(tokenizer.decode_batch([*rows, []], skip_special_tokens=False)),
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


@pytest.mark.parametrize(
    ("parts", "added"),
    [
        ({"model": WordLevel({"a": 0}, unk_token="a")}, []),
        ({"model": BPE(dropout=0.1)}, []),
        ({"normalizer": NFC()}, []),
        ({"pre_tokenizer": ByteLevel(add_prefix_space=True)}, []),
        ({"pre_tokenizer": ByteLevel(add_prefix_space=False, use_regex=False)}, []),
        ({}, ["two words"]),
        ({}, [AddedToken("<mask>", lstrip=True)]),
    ],
)
def test_rejects_settings_incompatible_with_per_word_encoding(tmp_path, parts, added):
    path = str(tmp_path / "tokenizer.json")
    base_tokenizer = Tokenizer(BPE())
    base_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    base_tokenizer.save(path)
    modified_tokenizer = bpe.load_tokenizer(path)
    for name, component in parts.items():
        setattr(modified_tokenizer, name, component)
    modified_tokenizer.add_tokens(added)
    modified_tokenizer.save(path)
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(path)
