"""Word tokenization and shingling for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from earshot.llm.batches import (
    lengths_to_offsets,
    is_run_start,
    expand_ranges,
    splitmix64,
)

SHINGLE_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """A batch's words in order, dictionary-encoded against ``vocabulary`` so each distinct word is processed once."""

    vocabulary: pa.Array
    ids: np.ndarray
    text_no: np.ndarray
    counts: np.ndarray

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum the values of each text's words, given one integer value per vocabulary entry."""
        return np.bincount(
            self.text_no, np.asarray(vocab_values)[self.ids], len(self.counts)
        ).astype(np.int64)

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.text_no[mask], minlength=len(self.counts))

    def window_hashes(self, width: int, n_windows: np.ndarray) -> np.ndarray:
        """Hash the first ``n_windows[i]`` windows of text ``i`` to 64 bits. Windows never cross text boundaries."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        offsets = lengths_to_offsets(self.counts + width - 1)
        padded = np.zeros(offsets[-1] + width, np.uint64)
        padded[expand_ranges(offsets[:-1], self.counts)] = vocab_hashes[self.ids]
        combined = np.zeros(offsets[-1], np.uint64)
        for shift in range(width):
            combined *= _HASH_MULTIPLIER
            combined += padded[shift : shift + len(combined)]
        return splitmix64(combined[expand_ranges(offsets[:-1], n_windows)])


def split_words(texts: pa.Array) -> Words:
    """Split texts on runs of ASCII whitespace."""
    return _encode_non_blank(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> Words:
    """Split texts on line feeds, treating each non-blank line as one token."""
    return _encode_non_blank(pc.split_pattern(texts, "\n"))


def _encode_non_blank(tokens: pa.ListArray) -> Words:
    encoded = tokens.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[ids]
    text_idx = pc.list_parent_indices(tokens).to_numpy()[non_blank]
    return Words(
        encoded.dictionary,
        ids[non_blank],
        text_idx,
        np.bincount(text_idx, minlength=len(tokens)),
    )


def shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle count per text and the shingles' 64-bit hashes, sorted within each text.

    ASCII letters are lowercased. A text shorter than ``width`` words has one shingle, and a blank text has none.
    """
    words = split_words(pc.ascii_lower(texts))
    n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = words.window_hashes(width, n_windows).view(np.int64)
    for text_hashes in np.split(hashes, lengths_to_offsets(n_windows)[1:-1]):
        text_hashes.sort()
    text_idx = np.repeat(np.arange(len(texts)), n_windows)
    distinct = is_run_start(text_idx, hashes)
    return np.bincount(text_idx[distinct], minlength=len(texts)), hashes[distinct]
