"""Range asymmetric numeral system for integer ids: static frequencies, independent blocks, interleaved lanes.

A packed array is a table of frequencies and the blocks it serves. Blocks are coded on their own, so they can be
decoded in any order; the block list holds, as checkpoints, where each one begins in the ids and in the bytes,
and a checksum of its ids. Within a block, id i belongs to lane i modulo the number of lanes, and a step codes one
id in every lane.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PRECISION = 20
BLOCK_IDS = 1 << 19
LANES = 4096
IDS_PER_LANE = 64
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)
HEAD = struct.Struct("<QII")
#: Of each block: first id, ids, lanes, words, first byte, checksum.
BLOCK = np.dtype([("first", "<u8"), ("ids", "<u4"), ("lanes", "<u4"), ("words", "<u4"), ("at", "<u8"), ("crc", "<u4")])


class CorruptBlock(ValueError):
    """A block's ids do not match its checksum."""


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their shares of 2 ** PRECISION, each at least 1."""
    if len(ids) and int(ids.max()) < 1 << PRECISION:
        every = np.bincount(ids)
        symbols = np.flatnonzero(every)
        counts = every[symbols]
    else:
        symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << PRECISION:
        raise ValueError("too many distinct ids for one table")
    shares = 1 + counts * ((1 << PRECISION) - len(symbols)) // max(1, counts.sum())
    if len(symbols):
        shares[np.argmax(shares)] += (1 << PRECISION) - shares.sum()
    return symbols.astype("<u4"), shares.astype("<u4")


def places_in(symbols: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The ids' places in the table."""
    if not len(symbols) or int(symbols[-1]) >= 1 << PRECISION:
        return np.searchsorted(symbols, ids)
    place = np.zeros(int(symbols[-1]) + 1, np.int32)
    place[symbols] = np.arange(len(symbols), dtype=np.int32)
    return place[ids]


def encode_block(places: np.ndarray, share: np.ndarray, before: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """Final states and words of one block; ``places`` are the ids' places in the table."""
    state = np.full(lanes, LOW, np.uint64)
    words = []
    shift = np.uint64(PRECISION)
    for begin in range((len(places) - 1) // lanes * lanes, -1, -lanes):
        now = places[begin:begin + lanes]
        x, f = state[:len(now)], share[now]
        full = x >= f << np.uint64(63 - PRECISION)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> WORD, x)
        turn = x // f
        state[:len(now)] = (turn << shift) + (x - turn * f) + before[now]
    return state, np.concatenate(words[::-1])


def decode_block(n: int, state: np.ndarray, words: np.ndarray, share: np.ndarray, before: np.ndarray,
                 place_of: np.ndarray) -> np.ndarray:
    """The places in the table of a block's ``n`` ids."""
    state, lanes, out, at = state.copy(), len(state), np.empty(n, np.int32), 0
    mask, shift = np.uint64((1 << PRECISION) - 1), np.uint64(PRECISION)
    for begin in range(0, n, lanes):
        x = state[:min(lanes, n - begin)]
        low = x & mask
        now = place_of[low]
        out[begin:begin + lanes] = now
        x = share[now] * (x >> shift) + low - before[now]
        need = np.flatnonzero(x < LOW)
        x[need] = (x[need] << WORD) | words[at:at + len(need)]
        at += len(need)
        state[:len(x)] = x
    return out


def pack(ids: np.ndarray) -> bytes:
    """Code an array of unsigned 32-bit ids."""
    symbols, share = frequencies(ids)
    places = places_in(symbols, ids)
    wide = share.astype(np.uint64)
    before = np.cumsum(wide) - wide
    blocks, body, at = [], [], 0
    for first in range(0, len(ids), BLOCK_IDS):
        part = places[first:first + BLOCK_IDS]
        lanes = max(1, min(LANES, len(part) // IDS_PER_LANE))
        state, words = encode_block(part, wide, before, lanes)
        crc = zlib.crc32(ids[first:first + BLOCK_IDS].astype("<u4").tobytes())
        blocks.append((first, len(part), lanes, len(words), at, crc))
        body += [state.astype("<u8").tobytes(), words.astype("<u4").tobytes()]
        at += 8 * lanes + 4 * len(words)
    table = zlib.compress(symbols.tobytes() + share.tobytes(), 1)
    return b"".join([HEAD.pack(len(ids), len(blocks), len(table)), table, np.array(blocks, BLOCK).tobytes(), *body])


def unpack(data: bytes | memoryview, blocks: range | None = None) -> np.ndarray:
    """Decode the ids of a packed array, or of a range of its blocks; a wrong checksum raises :class:`CorruptBlock`."""
    _, n_blocks, table_bytes = HEAD.unpack_from(data)
    table = np.frombuffer(zlib.decompress(data[HEAD.size:HEAD.size + table_bytes]), "<u4")
    symbols, share = table[:len(table) // 2], table[len(table) // 2:].astype(np.uint64)
    before = np.cumsum(share) - share
    place_of = np.repeat(np.arange(len(symbols), dtype=np.int32), share.astype(np.int64))
    listed = np.frombuffer(data, BLOCK, n_blocks, HEAD.size + table_bytes)
    begin = HEAD.size + table_bytes + listed.nbytes
    out = [np.zeros(0, np.uint32)]
    for i in blocks if blocks is not None else range(n_blocks):
        b = listed[i]
        at = begin + int(b["at"])
        state = np.frombuffer(data, "<u8", int(b["lanes"]), at)
        words = np.frombuffer(data, "<u4", int(b["words"]), at + state.nbytes)
        ids = symbols[decode_block(int(b["ids"]), state, words, share, before, place_of)]
        if zlib.crc32(ids.tobytes()) != b["crc"]:
            raise CorruptBlock(f"block {i}")
        out.append(ids)
    return np.concatenate(out)
