"""Byte-level BPE encoding and decoding as column functions, for vocabularies in the ``tokenizer.json`` format."""

import json
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8, size

from earshot.llm.batches import (
    make_arrow_udf,
    get_bytes_and_offsets,
    list_array,
    lengths_to_offsets,
    make_arrow_iterator_udf,
    struct_array,
)
from earshot.llm.bpe_merges import MergeTable
from earshot.llm.bpe_words import pre_tokenize
from earshot.llm.frames import text_or_empty

# Bytes that map to their own code point in byte-level tokenizer files.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass
class Tokenizer:
    """A BPE tokenizer. The vocabulary is serialized as a few arrays, and each task builds its own lookup tables."""

    token_bytes: pa.Array
    byte_ids: list[int]
    merges: np.ndarray
    added_tokens: dict[str, int]
    _table: MergeTable | None = None

    def encode(self, text: Column | str) -> Column:
        """Encode text without truncation. Null or empty text has no tokens; added tokens map to their own ids."""
        return make_arrow_udf(self.encode_batch, "array<int>")(_to_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        return make_arrow_udf(self.decode_batch, "string", slice_size=1 << 19)(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``token_ids`` and ``decoded`` text. Chaining encode and decode would encode twice."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return struct_array(token_ids=ids, decoded=self.decode_batch(ids))

        return make_arrow_udf(
            encode_and_decode, "token_ids array<int>, decoded string"
        )(_to_valid_utf8(text))

    def merge_table(self) -> MergeTable:
        """Return the merge table used to encode words, building it on first use."""
        if self._table is None:
            self._table = MergeTable(
                self.token_bytes.to_pylist(), self.byte_ids, self.merges
            )
        return self._table

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of non-null texts. Each distinct word in the batch is encoded once."""
        pre_tokenized = (
            pre_tokenize(text, self.added_tokens) for text in texts.to_pylist()
        )
        words = pa.array(pre_tokenized, pa.list_(pa.string()), size=len(texts))
        dict_encoded = words.flatten().dictionary_encode()
        bpe_ids = self.merge_table().encode(dict_encoded.dictionary)
        added_ids = pa.array(
            [[token_id] for token_id in self.added_tokens.values()], bpe_ids.type
        )
        added_idx = pc.index_in(
            dict_encoded.dictionary, pa.array(list(self.added_tokens), pa.string())
        )
        encoding_idx = pc.coalesce(
            added_idx.cast(pa.int64()),
            pa.array(len(added_ids) + np.arange(len(bpe_ids))),
        )
        ids_per_word = pa.concat_arrays([added_ids, bpe_ids]).take(
            encoding_idx.take(dict_encoded.indices)
        )
        return list_array(
            np.diff(ids_per_word.offsets.to_numpy()[words.offsets.to_numpy()]),
            ids_per_word.values,
        )

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Decode a batch of token id lists."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        bytes_by_id = pa.concat_arrays([self.token_bytes, pa.array([b""])])
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.token_bytes))
        data, token_offsets = get_bytes_and_offsets(
            bytes_by_id.take(np.where(in_vocab, flat_ids, len(self.token_bytes)))
        )
        offsets = token_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(offsets)
        ]
        return pa.array(texts, pa.string())


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a byte-level BPE tokenizer. Truncation and padding are ignored; unsupported options raise ValueError."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_tokenizer_spec(spec, path)
    unprintable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + n): byte for n, byte in enumerate(unprintable)
    }

    vocabulary = spec["model"]["vocab"]
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    bytes_by_id = {token_id: text.encode() for text, token_id in added_tokens.items()}
    bytes_by_id |= {
        token_id: bytes(map(char_to_byte.get, text))
        for text, token_id in vocabulary.items()
        if token_id not in bytes_by_id
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    return Tokenizer(
        token_bytes=pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        ),
        byte_ids=[
            vocabulary[character]
            for character in sorted(char_to_byte, key=char_to_byte.get)
        ],
        merges=np.array(merges, np.int32).reshape(-1, 3),
        added_tokens=added_tokens,
    )


def encode_documents(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``, without a shuffle.

    Null and empty texts have no tokens, and texts are never truncated. Duplicate rows are kept. Other columns
    pass through, unless they share a name with an output column. Empty input produces empty output.
    """
    encode_udf = make_arrow_iterator_udf(tokenizer.encode_batch, "array<int>")
    encoded_df = docs_df.withColumn("token_ids", encode_udf(_to_valid_utf8("text")))
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


def _to_valid_utf8(text: Column | str) -> Column:
    return make_valid_utf8(text_or_empty(text))


def _validate_tokenizer_spec(spec: dict, path: str | Path) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
