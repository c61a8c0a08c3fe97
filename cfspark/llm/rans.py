"""Static range asymmetric numeral system over arrays of token ids.

A frequency table shared by several blocks maps each id to its share of 2**20.
In a block, token ``i`` belongs to lane ``i % LANES``; all lanes advance
together, and words that lanes give off are interleaved in one stream.  Each
block can be decoded alone, and from each of its checkpoints, which hold the
lanes' states and the place in the stream every ``CHECKPOINT_STEPS`` steps.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = LANES * CHECKPOINT_STEPS * 4

_LEAST_STATE = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_SLOT = np.uint64((1 << SCALE_BITS) - 1)


def frequency_table(ids: np.ndarray) -> np.ndarray:
    """Share of each id in 2**20, indexed by id; ids that occur get at least 1."""
    counts = np.bincount(ids)
    shares = counts * ((1 << SCALE_BITS) / max(len(ids), 1))
    table = np.where(counts > 0, np.maximum(shares.astype(np.int64), 1), 0)
    if np.count_nonzero(table) > 1 << SCALE_BITS:
        raise ValueError(f"more than {1 << SCALE_BITS} distinct ids")
    surplus = int(table.sum()) - (1 << SCALE_BITS)
    for i in np.argsort(-table, kind="stable"):
        if surplus == 0:
            break
        change = surplus if surplus < 0 else min(surplus, int(table[i]) - max(1, int(table[i]) // 2))
        table[i] -= change
        surplus -= change
    return table.astype(np.uint32)


@dataclass
class Block:
    """Encoded tokens: checkpoints (states and places in ``words``) and a checksum of all of it."""

    n_tokens: int
    states: bytes
    places: list[int]
    words: bytes
    checksum: int

    def expected_checksum(self) -> int:
        return zlib.crc32(self.words, zlib.crc32(self.states))


def encode_block(ids: np.ndarray, table: np.ndarray) -> Block:
    """Encode up to ``BLOCK_TOKENS`` ids that all have a share in ``table``."""
    share = table.astype(np.uint64)
    start = np.cumsum(share) - share
    share, start = share[ids], start[ids]
    lanes = min(LANES, len(ids))
    state = np.full(lanes, _LEAST_STATE, dtype=np.uint64)
    given, snapshots = [], []
    for step in range((len(ids) - 1) // LANES, -1, -1):
        span = slice(step * LANES, min((step + 1) * LANES, len(ids)))
        f, x = share[span], state[: span.stop - span.start]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        given.append(x[full].astype(np.uint32))
        x[full] >>= _WORD
        quotient, rest = np.divmod(x, f)
        x[:] = (quotient << _SCALE) + rest + start[span]
        if step % CHECKPOINT_STEPS == 0:
            snapshots.append(state.copy())
    given.reverse()
    snapshots.reverse()
    places = np.concatenate(([0], np.cumsum([len(words) for words in given])))[:-1:CHECKPOINT_STEPS]
    block = Block(len(ids), np.concatenate(snapshots).tobytes(), places.tolist(), np.concatenate(given).tobytes(), 0)
    block.checksum = block.expected_checksum()
    return block


def slot_ids(table: np.ndarray) -> np.ndarray:
    """The id that owns each of the 2**20 slots."""
    return np.repeat(np.arange(len(table), dtype=np.uint32), table)


def decode_block(block: Block, table: np.ndarray, owners: np.ndarray, checkpoint: int = 0) -> np.ndarray:
    """Decode a block's ids from the given checkpoint to its end."""
    if block.checksum != block.expected_checksum():
        raise ValueError("a block of token ids is damaged: its checksum differs")
    share = table.astype(np.uint64)
    start = np.cumsum(share) - share
    lanes = min(LANES, block.n_tokens)
    words = np.frombuffer(block.words, dtype=np.uint32)
    state = np.frombuffer(block.states, dtype=np.uint64)[checkpoint * lanes : (checkpoint + 1) * lanes].copy()
    at = block.places[checkpoint]
    first = checkpoint * CHECKPOINT_STEPS * LANES
    out = np.empty(block.n_tokens - first, dtype=np.uint32)
    for begin in range(0, len(out), LANES):
        x = state[: min(LANES, len(out) - begin)]
        slot = x & _SLOT
        ids = owners[slot]
        out[begin : begin + len(x)] = ids
        x[:] = share[ids] * (x >> _SCALE) + slot - start[ids]
        low = np.flatnonzero(x < _LEAST_STATE)
        x[low] = (x[low] << _WORD) | words[at : at + len(low)]
        at += len(low)
    return out
