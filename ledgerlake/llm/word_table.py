"""A hash table from words to token ids, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

KEY_BYTES = 24
SLOT_BITS = 20

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordEncodingCache:
    """Caches ``encode(word)`` in 32-byte slots and resets when the load factor exceeds two thirds.

    Each slot stores the full word and its length, so hash collisions cannot cause false hits, plus a reference
    to its ids in a shared pool. Words too long for a slot are encoded on every lookup.
    """

    def __init__(
        self,
        encode: Callable[[bytes], list[int]],
        id_type: str,
        slot_bits: int = SLOT_BITS,
    ):
        self._encode = encode
        self._slot_bits = slot_bits
        self._slots = np.zeros((2**slot_bits, 4), np.uint64)
        self._pool = np.zeros(2**slot_bits, id_type)
        self._words = self._pooled = 0

    def ids(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words ``data[start:end]`` and the token count per word."""
        padded = data + bytes(KEY_BYTES)
        ids, counts = [self._pool[:0]], [starts[:0]]
        batch_size = max(len(self._slots) // 32, 1)
        for i in range(0, len(starts), batch_size):
            if 3 * self._words > 2 * len(self._slots) or self._pooled > 4 * len(
                self._slots
            ):
                self._slots[:] = self._words = self._pooled = 0
            pool_refs = self._places(
                padded, starts[i : i + batch_size], ends[i : i + batch_size]
            ).view(np.int64)
            sizes = pool_refs & (2**32 - 1)
            ids.append(
                self._pool[
                    np.repeat((pool_refs >> 32) - np.cumsum(sizes), sizes)
                    + np.arange(sizes.sum())
                ]
            )
            counts.append(sizes)
        return np.concatenate(ids), np.concatenate(counts)

    def _places(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Look up each word's pool reference with vectorized linear probing, inserting on a cache miss."""
        lengths = ends - starts
        pool_refs = np.zeros(len(starts), np.uint64)
        too_long = lengths >= KEY_BYTES
        pool_refs[too_long] = self._add_to_pool(data, starts[too_long], ends[too_long])

        chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        keys = [
            chunks[starts + offset] & _LOW_BYTES[(lengths - offset).clip(0, 8)]
            for offset in range(0, KEY_BYTES, 8)
        ]
        keys[2] |= lengths.astype(np.uint64) << np.uint64(56)
        hashes = sum(key * multiplier for key, multiplier in zip(keys, _MULTIPLIERS))
        initial_slots = (hashes ^ hashes >> np.uint64(32)) * _MULTIPLIERS[
            0
        ] >> np.uint64(64 - self._slot_bits)

        pending = np.flatnonzero(~too_long)
        slots = initial_slots[pending].view(np.int64)
        while len(pending):
            entries = self._slots.take(slots, axis=0)
            is_hit = np.logical_and.reduce(
                [entries[:, i] == key[pending] for i, key in enumerate(keys)]
            )
            pool_refs[pending] = entries[:, 3]
            misses = np.flatnonzero(~is_hit)
            pending, slots, is_occupied = (
                pending[misses],
                slots[misses],
                entries[misses, 2] != 0,
            )
            free_slots, first_indices = np.unique(
                slots[~is_occupied], return_index=True
            )
            inserts = pending[~is_occupied][first_indices]
            new_entries = [
                *(key[inserts] for key in keys),
                self._add_to_pool(data, starts[inserts], ends[inserts]),
            ]
            self._slots[free_slots] = np.column_stack(new_entries)
            self._words += len(inserts)
            slots = (slots + is_occupied) % len(self._slots)
        return pool_refs

    def _add_to_pool(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Encode words into the pool and return their references, packed as ``end_offset << 32 | token_count``."""
        encoded = [
            self._encode(data[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        sizes = np.fromiter(map(len, encoded), np.int64)
        offset, self._pooled = self._pooled, self._pooled + sizes.sum()
        if self._pooled > len(self._pool):
            self._pool = np.resize(self._pool, 2 * self._pooled)
        self._pool[offset : self._pooled] = np.fromiter(
            chain.from_iterable(encoded), self._pool.dtype
        )
        return ((offset + np.cumsum(sizes)) << 32 | sizes).view(np.uint64)
