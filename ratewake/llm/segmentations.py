"""Vectorized marginalization over all segmentations of words into subword pieces from a fixed vocabulary."""

import base64
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewake.llm.words import slice_by_bytes

# Approximate total size of the words in one lattice, in bytes.
LATTICE_BYTES = 2**17

# The symbols are the 256 byte values plus a word separator, which never appears in a piece.
_WORD_SEPARATOR = 256
_NUM_SYMBOLS = 257


@dataclass(frozen=True)
class Vocabulary:
    """A trie of byte-level subword pieces, stored level by level.

    A node ID is an index into its level's ``branches``, whose entries encode ``parent * 257 + byte``.
    ``pieces`` holds the ID of the piece that ends at each node, or -1 for non-terminal nodes.
    """

    size: int
    branches: list[pa.Array]
    pieces: list[np.ndarray]

    @classmethod
    def of(cls, pieces: Sequence[bytes]) -> "Vocabulary":
        """Build a vocabulary with IDs in input order, appending missing single bytes so any word can be segmented."""
        all_pieces = dict.fromkeys(
            [*filter(None, pieces), *(bytes([byte]) for byte in range(256))]
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(all_pieces)}
        branches, node_pieces, parents, remaining = [], [], {b"": 0}, list(piece_ids)
        while remaining:
            depth = len(branches) + 1
            prefixes = list(dict.fromkeys(piece[:depth] for piece in remaining))
            branches.append(
                pa.array(
                    [
                        parents[prefix[:-1]] * _NUM_SYMBOLS + prefix[-1]
                        for prefix in prefixes
                    ],
                    pa.int64(),
                )
            )
            node_pieces.append(
                np.array([piece_ids.get(prefix, -1) for prefix in prefixes], np.int32)
            )
            parents = {prefix: node for node, prefix in enumerate(prefixes)}
            remaining = [piece for piece in remaining if len(piece) > depth]
        return cls(len(piece_ids), branches, node_pieces)

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file, in which each line holds a Base64-encoded piece and its rank."""
        lines = Path(path).read_bytes().splitlines()
        return cls.of([base64.b64decode(line.partition(b" ")[0]) for line in lines])

    def occurrences(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(starts, ends, pieces)`` for all vocabulary matches, in ascending order of piece length."""
        starts = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        for depth, (branches, node_pieces) in enumerate(
            zip(self.branches, self.pieces)
        ):
            children = (
                pc.index_in(nodes * _NUM_SYMBOLS + symbols[starts + depth], branches)
                .fill_null(-1)
                .to_numpy()
            )
            active = np.flatnonzero(children >= 0)
            if not len(active):
                return
            starts = starts[active]
            nodes = children[active].astype(np.int64)
            pieces = node_pieces[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            yield starts[terminal], starts[terminal] + depth + 1, pieces[terminal]


class Lattice:
    """A segmentation lattice for a batch of words, with each piece occurrence as an edge between two byte positions.

    Each word is prefixed with a space. If no edge spans a position, every segmentation has a boundary there, and
    the sum over segmentations factorizes into the sums on either side. This splits words into short independent
    sections, and each step of the forward algorithm is vectorized across all sections.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[str]):
        symbols = np.frombuffer(
            "".join(f" {word}\n" for word in words).encode(), np.uint8
        ).astype(np.int64)
        is_separator = symbols == ord("\n")
        symbols[is_separator] = _WORD_SEPARATOR
        starts, ends, pieces = map(
            np.concatenate, zip(*vocabulary.occurrences(symbols))
        )

        positions = np.arange(len(symbols))
        max_ends = positions + 1
        np.maximum.at(max_ends, starts, ends)
        is_section_end = np.maximum.accumulate(max_ends) == positions + 1
        section_start = np.maximum.accumulate(
            np.where(np.roll(is_section_end, 1), positions, 0)
        )[starts]
        steps = ends - section_start
        order = np.argsort(steps.astype(np.min_scalar_type(steps.max())), kind="stable")

        word_indices = np.cumsum(is_separator) - is_separator
        self.pieces = pieces[order]
        self.words = word_indices[starts[order]]
        # No edge ends at position 0, so it serves as the shared start node of every section.
        self._starts = np.where(starts == section_start, 0, starts)[order]
        self._ends = ends[order]
        self._steps = [
            slice(*bounds)
            for bounds in pairwise(np.cumsum(np.bincount(steps)).tolist())
        ]
        self._section_ends = np.flatnonzero(is_section_end & ~is_separator) + 1
        self._section_words = word_indices[self._section_ends - 1]
        self._positions = len(symbols)

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        """Return, for each position, the log of the total probability of all paths from the start of its section."""
        forward = np.full(self._positions, -np.inf)
        sums = np.zeros(self._positions)
        forward[0] = 0.0
        for step in self._steps:
            ends = self._ends[step]
            log_probs = forward[self._starts[step]] + edge_weights[step]
            np.maximum.at(forward, ends, log_probs)
            max_log_probs = forward[ends]
            np.add.at(sums, ends, np.exp(log_probs - max_log_probs))
            forward[ends] = max_log_probs + np.log(sums[ends])
        return forward

    def log_likelihoods(self, edge_weights: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood marginalized over all segmentations, given the edge log probabilities."""
        return np.bincount(
            self._section_words, self._forward(edge_weights)[self._section_ends]
        )

    def expected_uses(
        self, edge_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each edge's expected count, given the word frequencies in ``word_counts``."""
        forward = self._forward(edge_weights)
        node_counts = np.zeros(self._positions)
        edge_counts = np.empty(len(self.pieces))
        node_counts[self._section_ends] = word_counts[self._section_words]
        for step in reversed(self._steps):
            starts = self._starts[step]
            ends = self._ends[step]
            edge_counts[step] = node_counts[ends] * np.exp(
                forward[starts] + edge_weights[step] - forward[ends]
            )
            np.add.at(node_counts, starts, edge_counts[step])
        return edge_counts


def build_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[slice, Lattice]]:
    """Build one lattice per batch of about ``LATTICE_BYTES`` of words. Words must not contain newlines."""
    return (
        (batch, Lattice(vocabulary, words[batch].to_pylist()))
        for batch in slice_by_bytes(words, LATTICE_BYTES)
    )
