"""Byte-pair encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, ACL 2020).

Candidate merges of adjacent symbols are queued by highest score, then leftmost position. When a
candidate is popped, a hash of its text's key, its position and its pair decides whether to drop it.

No merge can span two characters that are never adjacent in a piece, so a text splits into short
*words* with independent priority queues. Merge steps are vectorised across many words at once.
"""

import heapq
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from beatbook.llm.arrays import GOLDEN_GAMMA, SortedHashes, mix64, lengths_to_offsets
from beatbook.llm.batches import (
    binary_array,
    block_slices,
    list_offsets,
    flatten_text_bytes,
)

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A queue entry packs the score rank, position in the word and piece id, from high to low bits.
_RANK_SHIFT, _PLACE_SHIFT = 32, 24
_NO_MERGE, _NEVER_ADJACENT = 2**61, 2**62
_WORD_WIDTHS = (1, 4, 8, 12, 16, 32, 64)
_CHARACTERS_PER_BATCH = 2**19
_VALIDATION_TEXT = (
    "  The \N{LATIN SMALL LIGATURE FI}rst of 1,024\tunforeseen  trials\n\U0010fffd "
)


class Vocabulary(NamedTuple):
    """A SentencePiece model stored as lookup arrays.

    ``characters`` maps code points to token ids, and ``byte_ids`` maps bytes to token ids.
    ``pairs`` maps id pairs to merge queue entries. ``sizes`` and ``surfaces`` hold each token's
    length in characters and its bytes.
    """

    unknown: int
    characters: np.ndarray
    byte_ids: np.ndarray
    pairs: SortedHashes
    sizes: np.ndarray
    surfaces: pa.Array

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a BPE model that uses byte fallback and doesn't normalise its input."""
        model = SentencePieceProcessor(model_file=str(model_file))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if model.unk_id() in byte_ids:
            raise ValueError(
                f"{model_file} has no byte pieces, so it can't encode every text"
            )
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = {
            model.id_to_piece(i).replace(_SPACE_MARKER, " "): i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        sizes = np.ones(len(model), np.int64)
        surfaces = [b""] * len(model)
        char_ids = np.full(
            max(ord(piece[0]) for piece in piece_ids) + 2, model.unk_id(), np.int32
        )
        for piece, i in piece_ids.items():
            sizes[i], surfaces[i] = len(piece), piece.encode()
            if len(piece) == 1:
                char_ids[ord(piece)] = i
        for byte, i in enumerate(byte_ids):
            surfaces[i] = bytes([byte])

        pairs = _build_merge_table(
            piece_ids, [model.get_score(i) for i in range(len(model))]
        )
        vocabulary = cls(
            model.unk_id(),
            char_ids,
            np.array(byte_ids),
            pairs,
            sizes,
            pa.array(surfaces),
        )
        actual_ids = encode(vocabulary, [_VALIDATION_TEXT], np.zeros(1, np.int64), 0)[0]
        if actual_ids.tolist() != model.encode(_VALIDATION_TEXT):
            raise ValueError(
                f"{model_file} isn't a merge-type model that leaves text as it is"
            )
        return vocabulary

    def entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge queue entry for each pair of ids, with the position bits unset."""
        return self.pairs.get(_pair_hashes(left, right), _NEVER_ADJACENT)


def encode(
    vocabulary: Vocabulary, texts: list[str], keys: np.ndarray, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened token ids and per-text offsets. Each text's 64-bit key seeds its dropout."""
    prefixed = [text and f" {text}" for text in texts]
    offsets = lengths_to_offsets([len(text) for text in prefixed])
    code_points = np.frombuffer("".join(prefixed).encode("utf-32-le"), "<u4")
    merger = _BpeMerger(vocabulary, code_points, offsets, keys, dropout)
    merger.run()

    starts = np.flatnonzero(merger.is_start)
    ids = merger.symbols[starts]
    offsets = np.searchsorted(starts, offsets)
    unknown_idx = np.flatnonzero(ids == vocabulary.unknown)
    unknown_chars = code_points[starts[unknown_idx]]
    fallback_bytes = np.frombuffer(
        unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    counts = np.ones(len(ids), np.int64)
    counts[unknown_idx] += np.searchsorted(
        [0x80, 0x800, 0x10000], unknown_chars, "right"
    )
    ids = np.repeat(ids, counts)
    ids[ids == vocabulary.unknown] = vocabulary.byte_ids[fallback_bytes]
    return ids, lengths_to_offsets(counts)[offsets]


def decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.BinaryArray:
    """Decode each list of token ids to bytes, removing the leading space added by ``encode``."""
    data, piece_offsets = flatten_text_bytes(
        vocabulary.surfaces.take(ids.flatten()).fill_null(b"")
    )
    decoded = binary_array(data, piece_offsets[list_offsets(ids)]).to_pylist()
    return pa.array([text.removeprefix(b" ") for text in decoded], pa.binary())


def is_merge_dropped(
    keys: np.ndarray,
    positions: np.ndarray,
    left: np.ndarray,
    piece: np.ndarray,
    dropout: float,
) -> np.ndarray:
    """Decide whether to drop each merge by hashing its text key, position, left id and piece id."""
    salts = keys.view(np.uint64) + positions.view(np.uint64) * GOLDEN_GAMMA
    return mix64(salts ^ _pair_hashes(left, piece)) >> 11 < np.uint64(dropout * 2**53)


def _pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    keys = (left.astype(np.int64) << _PLACE_SHIFT | right).view(
        np.uint64
    ) * GOLDEN_GAMMA
    return (keys ^ keys >> 32) * GOLDEN_GAMMA


def _build_merge_table(ids: dict[str, int], scores: list[float]) -> SortedHashes:
    ranks = np.unique(np.negative(scores), return_inverse=True)[1].tolist()
    entries = {pair: _NO_MERGE for piece in ids for pair in pairwise(piece)}
    for piece, piece_id in ids.items():
        for split in range(1, len(piece)):
            entries[piece[:split], piece[split:]] = (
                ranks[piece_id] << _RANK_SHIFT | piece_id
            )
    known = [
        (ids[a], ids[b], entry)
        for (a, b), entry in entries.items()
        if a in ids and b in ids
    ]
    left, right, values = np.array(known, np.int64).reshape(-1, 3).T
    return SortedHashes.of(_pair_hashes(left, right), values)


class _BpeMerger:
    """Applies BPE merges to a batch of concatenated texts.

    ``symbols`` stores a piece's id at both its first and last character, so that the neighbours on
    either side can look it up. ``is_start`` marks the first character of each piece.
    """

    def __init__(self, vocabulary, code_points, offsets, keys, dropout):
        self.vocabulary = vocabulary
        self.offsets = offsets
        self.keys = keys
        self.dropout = dropout
        self.symbols = vocabulary.characters.take(code_points, mode="clip")
        self.is_start = np.ones(len(code_points), bool)
        self.entries = np.full(len(code_points), _NEVER_ADJACENT)
        for start in range(0, len(code_points), _CHARACTERS_PER_BATCH):
            batch = self.symbols[start : start + _CHARACTERS_PER_BATCH + 1]
            self.entries[start : start + len(batch) - 1] = vocabulary.entries(
                batch[:-1], batch[1:]
            )
        self.entries[offsets[offsets > 0] - 1] = _NEVER_ADJACENT

    def run(self) -> None:
        word_offsets = np.append(0, np.flatnonzero(self.entries == _NEVER_ADJACENT) + 1)
        for word_slice in block_slices(word_offsets, _CHARACTERS_PER_BATCH):
            starts = word_offsets[:-1][word_slice]
            ends = word_offsets[1:][word_slice]
            lengths = ends - starts
            for prev_width, width in pairwise(_WORD_WIDTHS):
                bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
                self._merge_together(starts[bucket], ends[bucket], width)
            for word in np.flatnonzero(lengths > _WORD_WIDTHS[-1]):
                self._merge_alone(int(starts[word]), int(ends[word]))

    def _texts_at(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and start offset of the text containing each word."""
        text_idx = np.searchsorted(self.offsets, starts, "right") - 1
        return self.keys[text_idx], self.offsets[text_idx]

    def _merge_together(self, starts: np.ndarray, ends: np.ndarray, width: int) -> None:
        """Merge words in bulk. Each queue is a matrix column whose minimum is its next merge."""
        symbols = self.symbols
        sizes = self.vocabulary.sizes
        lookup = self.vocabulary.entries
        keys, text_starts = self._texts_at(starts)
        positions = np.arange(width)[:, None]
        stride = len(starts)
        queues = (
            self.entries.take(np.minimum(starts + positions, ends - 1))
            | positions << _PLACE_SHIFT
        )
        slots = queues.reshape(-1)
        while len(word := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)):
            best = best[word]
            pos = best >> _PLACE_SHIFT & 0xFF
            piece = best & 2**_PLACE_SHIFT - 1
            idx = starts[word] + pos
            slot = pos * stride + word
            slots[slot] = _NO_MERGE
            left = symbols[idx]
            drop = is_merge_dropped(
                keys[word], idx - text_starts[word], left, piece, self.dropout
            )
            keep = np.flatnonzero(~drop)
            word = word[keep]
            pos = pos[keep]
            piece = piece[keep]
            idx = idx[keep]
            slot = slot[keep]

            left_size = sizes.take(left[keep])
            end = idx + sizes[piece]
            self.is_start[idx + left_size] = False
            slots[slot + left_size * stride] = _NO_MERGE
            symbols[idx] = symbols[end - 1] = piece.astype(np.int32)

            sel = np.flatnonzero(end < ends[word])
            slots[slot[sel]] = (
                lookup(piece[sel], symbols[end[sel]]) | pos[sel] << _PLACE_SHIFT
            )
            sel = np.flatnonzero(pos > 0)
            neighbour = symbols[idx[sel] - 1]
            pos = pos[sel] - sizes.take(neighbour)
            slots[pos * stride + word[sel]] = (
                lookup(neighbour, piece[sel]) | pos << _PLACE_SHIFT
            )

    def _merge_alone(self, start: int, end: int) -> None:
        """Merge a single long word in O(n log n) steps, using a heap as its queue."""
        symbols = self.symbols
        sizes = self.vocabulary.sizes
        keys, text_starts = self._texts_at(np.array([start]))
        heap, entry_cache = [], {}

        def push_candidate(i: int, j: int) -> None:
            pair = symbols.item(i), symbols.item(j)
            if pair not in entry_cache:
                entry_cache[pair] = self.vocabulary.entries(
                    *np.array(pair)[:, None]
                ).item()
            if entry_cache[pair] < _NO_MERGE:
                heapq.heappush(heap, (entry_cache[pair] >> _RANK_SHIFT, i, j, pair))

        for i in range(start, end - 1):
            push_candidate(i, i + 1)
        while heap:
            _, i, j, pair = heapq.heappop(heap)
            if not self.is_start[i] or pair != (symbols.item(i), symbols.item(j)):
                continue
            piece = entry_cache[pair] & 2**_PLACE_SHIFT - 1
            if is_merge_dropped(
                keys, i - text_starts, symbols[i : i + 1], piece, self.dropout
            )[0]:
                continue
            piece_end = i + sizes.item(piece)
            self.is_start[j] = False
            symbols[i] = symbols[piece_end - 1] = piece
            if i > start:
                push_candidate(i - sizes.item(symbols[i - 1]), i)
            if piece_end < end:
                push_candidate(i, piece_end)
