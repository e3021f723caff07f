"""Tokenize Arrow batches of text into lowercase, dictionary-encoded words."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Major Unicode categories treated as word characters.
LETTER_CATEGORIES = "LM"
ALPHANUMERIC_CATEGORIES = "LMN"

# Approximate chunk size in characters. Bounds the intermediate arrays regardless of text length.
STRETCH_CHARS = 2**20

# Tokenization uses several times the memory of its input, so batches are processed in slices of about this size.
SLICE_BYTES = 8 * 2**20

# Longer runs of letters are split into multiple words to bound the per-word processing cost.
MAX_WORD_LENGTH = 1024

_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0d]")
_WORD_PATTERN = re.compile(f"[^ ]{{1,{MAX_WORD_LENGTH}}}")


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The words of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1)
        has_words = np.diff(self.offsets) > 0
        sums[has_words] = np.add.reduceat(
            word_values[self.codes], self.offsets[:-1][has_words], dtype=float
        )
        return sums


def slice_by_bytes(texts: pa.Array, size: int) -> Iterator[slice]:
    """Split non-null texts into consecutive slices of about ``size`` bytes. One large text can exceed that size."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // size
    )
    return starmap(
        slice,
        pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
        ),
    )


def split_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    return (
        texts[batch_slice]
        for texts in batches
        for batch_slice in slice_by_bytes(texts, SLICE_BYTES)
    )


def chunk_text(text: str) -> Iterator[str]:
    """Yield the full text in one or more chunks of about ``STRETCH_CHARS``, splitting only at ASCII whitespace."""
    start = 0
    while boundary := _WHITESPACE_PATTERN.search(text, start + STRETCH_CHARS):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _batch_text_chunks(texts: pa.Array) -> Iterator[tuple[list[int], list[str]]]:
    """Yield batches of consecutive chunks, along with the index of each chunk's source text."""
    text_indices, chunks, size = [], [], 0
    for index, text in enumerate(texts):
        for chunk in chunk_text(text.as_py() or ""):
            if size >= STRETCH_CHARS:
                yield text_indices, chunks
                text_indices, chunks, size = [], [], 0
            text_indices.append(index)
            chunks.append(chunk)
            size += len(chunk)
    yield text_indices, chunks


def _normalize_texts(chunks: list[str], categories: str) -> list[str]:
    """Lowercase characters in the given Unicode categories and replace all others with spaces."""
    code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    char_counts = np.bincount(code_points)
    translation_table = np.full(len(char_counts), ord(" "), "<u4")
    for character in map(chr, np.flatnonzero(char_counts)):
        if unicodedata.category(character)[0] in categories:
            translation_table[ord(character)] = ord(character.lower()[0])
    normalized = translation_table[code_points].tobytes().decode("utf-32-le")
    return [
        normalized[start:end]
        for start, end in pairwise(accumulate(map(len, chunks), initial=0))
    ]


def _tokenize(normalized_chunks: list[str]) -> pa.ListArray:
    words = pc.ascii_split_whitespace(
        pa.array([chunk.strip(" ") or None for chunk in normalized_chunks], pa.string())
    )
    if (pc.max(pc.binary_length(words.flatten())).as_py() or 0) <= MAX_WORD_LENGTH:
        return words
    return pa.array(map(_WORD_PATTERN.findall, normalized_chunks), words.type)


def split_words(texts: pa.Array, categories: str) -> TokenizedTexts:
    """Tokenize texts into maximal runs of characters in the given Unicode categories. Null texts have no words."""
    word_counts = np.zeros(len(texts), np.int64)
    encoded = []
    for text_indices, chunks in _batch_text_chunks(texts):
        words = _tokenize(_normalize_texts(chunks, categories))
        np.add.at(word_counts, text_indices, np.diff(words.offsets.to_numpy()))
        encoded.append(words.flatten().dictionary_encode())
    unified = pa.chunked_array(encoded).unify_dictionaries().chunks
    codes = np.concatenate([chunk.indices.to_numpy() for chunk in unified])
    return TokenizedTexts(
        unified[0].dictionary, codes, np.concatenate(([0], np.cumsum(word_counts)))
    )
