"""Byte-level byte-pair encoding (BPE) and decoding as column functions.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces are bucketed by length
into the rows of a padded matrix. Each iteration merges the leftmost lowest-rank pair in every row, compacts the
matrix by one column, and looks up the two new adjacent pairs in a hash table. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import json
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from riskflow.llm.text import expand_ranges, lengths_to_offsets, utf8, values_of

# The published pre-tokenization regex for the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BUCKET_WIDTHS = (4, 8, 12, 16, 32, 64, 256)
_PIECES_AT_A_TIME = 500_000
_PADDING = _NO_RANK = np.iinfo(np.int32).max
_FREE_SLOT = -1
_ASCII = bytes(range(128))


class PairRanks:
    """An open-addressing hash table mapping token id pairs to merge ranks, with vectorized lookups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._bits = (2 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _FREE_SLOT, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_free = self._keys[slots] == _FREE_SLOT
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum int32 value if the pair has no merge rule."""
        keys, slots = self._home(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _FREE_SLOT)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        """Return the table as a dict for single-pair lookups."""
        occupied = self._keys != _FREE_SLOT
        left, right = np.divmod(self._keys[occupied], 1 << 32)
        return dict(
            zip(zip(left.tolist(), right.tolist()), self._ranks[occupied].tolist())
        )

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        fibonacci_hash = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (fibonacci_hash >> np.uint64(64 - self._bits)).view(np.int64)


class BytePairCodec:
    """A byte-level BPE encoder and decoder. Special token strings are treated as ordinary text.

    Null or empty text produces no token ids. Invalid UTF-8 bytes are replaced with U+FFFD. Each row is encoded
    independently and without truncation, so duplicate rows and other columns do not affect the result.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes, int]],
        *,
        whole_pieces: bool,
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        """``merges`` holds (left, right, rank). With ``whole_pieces``, pieces in the vocabulary skip merging."""
        merge_rules = [
            (ids[left], ids[right], rank, ids[left + right])
            for left, right, rank in merges
        ]
        left, right, ranks, merged_ids = (
            np.array(merge_rules, np.int32).reshape(-1, 4).T
        )
        self._pairs = PairRanks(left, right, ranks)
        self._merged = np.zeros(ranks.max(initial=0) + 1, np.int32)
        self._merged[ranks] = merged_ids
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        id_to_token = {token_id: token for token, token_id in ids.items()}
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        self._whole_pieces = whole_pieces
        self._pattern = pattern

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a ``.tiktoken`` file. Two tokens merge if their concatenation is a token, whose id is the rank."""
        lines = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        candidates = (
            (token[:i], token[i:], rank)
            for token, rank in ids.items()
            for i in range(1, len(token))
        )
        merges = [merge for merge in candidates if merge[0] in ids and merge[1] in ids]
        return cls(ids, merges, whole_pieces=True, pattern=pattern)

    @classmethod
    def from_tokenizer_file(cls, path: str | Path) -> BytePairCodec:
        """Load a byte-level BPE from a ``tokenizers`` JSON file. Only listed pairs merge, in list order."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_standard_split = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not is_standard_split
            or config.get("normalizer")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        # The format stores printable bytes as-is and maps the rest to code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = {
            256 + position: byte for position, byte in enumerate(unprintable)
        }
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (token_bytes[left], token_bytes[right], rank)
            for rank, (left, right) in enumerate(pairs)
        ]
        ids = {
            token_bytes[token]: token_id for token, token_id in model["vocab"].items()
        }
        return cls(ids, merges, whole_pieces=bool(model.get("ignore_merges")))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids."""

        def encode(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(self.encode_batch(texts)))

        return arrow_udf(encode, "array<int>")(utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode each array of token ids to bytes. Nulls decode to empty bytes; an unknown id raises an error."""

        def decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass. Return a struct of ``ids`` (see ``pack_token_ids``) and ``decoded`` bytes."""

        def pack_and_decode(id_lists: pa.ListArray) -> pa.Array:
            packed = pack_token_ids(
                id_lists.values.to_numpy(), id_lists.offsets.to_numpy()
            )
            return pa.StructArray.from_arrays(
                [packed, self.decode_batch(id_lists)], ["ids", "decoded"]
            )

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pack_and_decode(id_lists)
                for texts in batches
                for id_lists in self.encode_batch(texts)
            )

        return arrow_udf(round_trip, "ids binary, decoded binary")(utf8(text))

    def encode_batch(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Encode binary ``texts`` within a task, yielding ids in order for a few megabytes of input at a time."""
        pattern = regex.compile(self._pattern)
        pieces, text_offsets = [], [0]
        for text in values_of(texts):
            if len(pieces) >= _PIECES_AT_A_TIME:
                yield self._encode_texts(pieces, text_offsets)
                pieces, text_offsets = [], [0]
            pieces += pretokenize(text, pattern)
            text_offsets.append(len(pieces))
        yield self._encode_texts(pieces, text_offsets)

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes within a task."""
        tokens = self._tokens.take(id_lists.flatten()).fill_null(b"")
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def _encode_texts(self, pieces: list[str], text_offsets: list[int]) -> pa.ListArray:
        dict_encoded = pa.array(pieces, pa.binary()).dictionary_encode()
        id_lists = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(text_offsets), id_lists.values
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece, starting from one id per byte. Merged ids overwrite the start of its buffer slice."""
        sizes = pc.binary_length(pieces).to_numpy()
        starts = lengths_to_offsets(sizes)[:-1]
        counts = sizes.copy()
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, sizes.sum())
        ]
        if self._whole_pieces:
            vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
            ids[starts[vocab_ids >= 0]], counts[vocab_ids >= 0] = (
                vocab_ids[vocab_ids >= 0],
                1,
            )

        bucket_ids = np.where(counts > 1, np.searchsorted(_BUCKET_WIDTHS, sizes), -1)
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            indices = np.flatnonzero(bucket_ids == bucket)
            matrix = np.full((len(indices), width + 1), _PADDING, np.int32)
            matrix[np.arange(width + 1) < sizes[indices, None]] = ids[
                expand_ranges(starts[indices], sizes[indices])
            ]
            matrix = self._merge_rows(matrix)
            counts[indices] = (matrix != _PADDING).sum(axis=1)
            ids[expand_ranges(starts[indices], counts[indices])] = matrix[
                matrix != _PADDING
            ]

        if len(long_indices := np.flatnonzero(bucket_ids == len(_BUCKET_WIDTHS))):
            ranks = self._pairs.as_dict()
            for piece_idx, start in zip(long_indices, starts[long_indices]):
                merged_ids = self._merge_long_piece(
                    ids[start : start + sizes[piece_idx]].tolist(), ranks
                )
                ids[start : start + len(merged_ids)], counts[piece_idx] = (
                    merged_ids,
                    len(merged_ids),
                )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), ids[expand_ranges(starts, counts)]
        )

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply all merges to each row. The last column is padding and also pads the left edge via index -1."""
        result, source_rows = np.full_like(ids, _PADDING), np.arange(len(ids))
        ranks = self._pairs.of(ids, np.roll(ids, -1, axis=1))
        while len(ids):
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), pos]
            done = min_ranks == _NO_RANK
            result[source_rows[done], : ids.shape[1]] = ids[done]
            ids, ranks, source_rows, pos, min_ranks = (
                arr[~done] for arr in (ids, ranks, source_rows, pos, min_ranks)
            )

            prefix_mask = np.arange(ids.shape[1] - 1) <= pos[:, None]
            ids, ranks = (
                np.where(prefix_mask, arr[:, :-1], arr[:, 1:]) for arr in (ids, ranks)
            )
            rows = np.arange(len(ids))
            merged_ids = self._merged[min_ranks]
            ids[rows, pos] = merged_ids
            ranks[rows, pos - 1] = self._pairs.of(ids[rows, pos - 1], merged_ids)
            ranks[rows, pos] = self._pairs.of(merged_ids, ids[rows, pos + 1])
        return result

    def _merge_long_piece(
        self, piece: list[int], ranks: Mapping[tuple[int, int], int]
    ) -> list[int]:
        """Apply merges using a heap, in the same order as ``_merge_rows``, which is quadratic in piece length."""
        ids = [None, *piece, None]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        heap = sorted(
            (ranks[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in ranks
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ranks.get((ids[pos], ids[right_pos])) != rank:
                continue
            ids[pos], ids[right_pos] = int(self._merged[rank]), None
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left_pos in (prev_pos[pos], pos):
                if (pair := (ids[left_pos], ids[next_pos[left_pos]])) in ranks:
                    heapq.heappush(heap, (ranks[pair], left_pos))
        return [token_id for token_id in ids if token_id is not None]


def pretokenize(text: bytes, pattern: regex.Pattern) -> list[str]:
    """Split text into pieces, matching the pre-tokenization of the tokenizer libraries.

    Regex engines disagree on whether recently added Unicode characters are letters. Text containing a code point
    that is unassigned in Python's Unicode database therefore falls back to the slower ``tokenizers`` engine.
    """
    decoded = text.decode(errors="replace")
    non_ascii = text.translate(None, _ASCII).decode(errors="replace")
    if "Cn" in map(unicodedata.category, set(non_ascii)):
        pre_tokenizer = Split(Regex(pattern.pattern), "removed", invert=True)
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(decoded)]
    return pattern.findall(decoded, concurrent=False)


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each slice of ``ids`` delimited by ``offsets`` as a binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32) * 4),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
