"""Test BPE against the tokenizers library, and speculative encoding against exact merging."""

import random
import sys
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from earshot.llm.bpe import encode_documents, load_tokenizer
from earshot.llm.bpe_merges import MergeTable
from earshot.llm.bpe_words import pre_tokenize
from tests.llm.corpus import make_documents_df, prose

EDGE_CASE_TEXTS = [
    "",
    " ",
    "I'll say they've 'twas DON'T  two   spaces \n\n\tand\r\n the end  ",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>\n\n<|endoftext",
    "é 😀 日本語 é ٣٤ ½   x \x00\x1c\x85 ﻿�",
    "\ua7ce's \U000323b0're \U00011de0'll",
    "a" * 5001,
    "=" * 333 + " " * 100 + "1234567890" * 30,
]


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return load_tokenizer(tokenizer_path)


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return tokenizers.Tokenizer.from_file(tokenizer_path)


def test_encode_batch_matches_library(tokenizer, library):
    rng = random.Random(0)
    fragments = [*"ab 1'st\n.é😀 ", "  ", "the", "ing", "'re", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(100)),
        *("".join(rng.choices(fragments, k=40)) for _ in range(1000)),
    ]
    encoded = tokenizer.encode_batch(pa.array(texts))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode_batch(encoded).to_pylist() == texts


def test_pre_tokenize_matches_library_for_every_code_point(library):
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    for start in range(0, len(characters), 4096):
        text = "".join(
            f"a{character}1{character}"
            for character in characters[start : start + 4096]
        )
        expected = [
            end - begin
            for _, (begin, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert list(map(len, pre_tokenize(text))) == expected


def test_decode_batch_matches_library_for_arbitrary_ids(tokenizer, library):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(rng.choice((256, 51_000))) for _ in range(12)]
        for _ in range(500)
    ]
    decoded = tokenizer.decode_batch(
        pa.array([*sequences, None, [None, -1]], pa.list_(pa.int32()))
    )
    assert decoded.to_pylist() == [
        *(
            library.decode(token_ids, skip_special_tokens=False)
            for token_ids in sequences
        ),
        "",
        "",
    ]


@pytest.mark.parametrize("seed", range(10))
def test_verification_accepts_proposal_iff_it_matches_exact_merge(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices([*b"ab", *range(256, len(vocab))], k=2)
        if (merged := vocab[left] + vocab[right]) not in vocab and len(merged) < 6:
            merges.append((left, right, len(vocab)))
            vocab.append(merged)
    merge_table = MergeTable(vocab, range(256), np.array(merges))
    words = [
        bytes(letters)
        for length in range(1, 9)
        for letters in product(b"ab", repeat=length)
    ]
    expected = [merge_table.merge_one(word) for word in words]

    word_indices, tokens = merge_table.propose(pa.array(words))
    for proposal, expected_tokens in (
        (tokens[word_indices == n], token_ids) for n, token_ids in enumerate(expected)
    ):
        assert merge_table.compatible(proposal[:-1], proposal[1:]).all() == (
            proposal.tolist() == expected_tokens
        )
    assert merge_table.encode(pa.array(words)).to_pylist() == expected


def test_documents_round_trip_through_encode_and_decode(spark, tokenizer_path, library):
    tokenizer = load_tokenizer(tokenizer_path)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, prose("long", 330_000)]),
        (1, " "),
        (None, "no id"),
    ]
    encoded_df = encode_documents(make_documents_df(spark, rows), tokenizer)
    actual = encoded_df.select(
        "doc_id", "n_tokens", tokenizer.decode("token_ids")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (n, len(library.encode(text or "")), text or "") for n, text in rows
    )
    two_columns_df = make_documents_df(spark, [(1, None)]).select(
        tokenizer.encode("text"), tokenizer.encode("label")
    )
    assert tuple(two_columns_df.first()) == ([], library.encode("extra").ids)
    assert encode_documents(make_documents_df(spark, []), tokenizer).collect() == []


def test_rejects_non_byte_level_tokenizer(tokenizer_path):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(Path(tokenizer_path).with_name("word_bpe_49k.json"))
