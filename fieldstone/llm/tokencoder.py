"""Adaptive range coding of token ids, for many blocks side by side.

Three predictions are mixed for each id: the id that last followed the same two ids, the one that last
followed the same one, and, regardless of what came before, how often each id occurs. How often each
prediction came true of late in the block, apart for four situations, gives their shares of the coding
range. Every block starts afresh and has a checksum; the ids' frequencies, to half a power
of two, are stored once for all blocks. numpy takes one step in all blocks at a time, so coder and decoder
run the same model on arrays with one place per block.
"""

from __future__ import annotations

import math
import zlib

import numpy as np

BLOCK = 1024
LANES = 2048
SLOTS = 1024
MAX_ID = (1 << 17) - 1
#: Shares are parts of these powers of two, and a share moves this fast towards what came true.
MIX_BITS, ID_BITS, RATE = 12, 20, 5
LEAST = 40
#: The coding range is three digits wide, and wider than two before each id.
DIGIT = 16
TWO_DIGITS = 1 << 2 * DIGIT


class _Frequencies:
    """Each id's share of the range when only its frequency counts; ids that don't occur have none."""

    def __init__(self, levels: np.ndarray):
        """``levels``: 0 for ids that don't occur, else 1 and twice the logarithm of their number."""
        weight = np.array([0, *(math.isqrt(1 << level + 8) for level in range(64))], np.int64)[levels]
        room = (1 << ID_BITS) - np.count_nonzero(weight)
        self.share = np.where(weight > 0, 1 + weight * room // max(int(weight.sum()), 1), 0)
        if len(levels):
            self.share[self.share.argmax()] += (1 << ID_BITS) - self.share.sum()
        self.begin = np.cumsum(self.share) - self.share
        # One more place, with the whole range, stands for an id that another prediction has told.
        self.told = len(self.share)
        self.begins, self.shares = np.append(self.begin, 0), np.append(self.share, 1 << ID_BITS)

    @staticmethod
    def levels_of(ids: np.ndarray) -> np.ndarray:
        counts = np.bincount(ids)
        return np.where(counts > 0, 1 + np.rint(2 * np.log2(np.maximum(counts, 1))), 0).astype(np.uint8)


class _Model:
    """What every block has seen so far."""

    def __init__(self, blocks: int, known: _Frequencies):
        self.blocks = np.arange(blocks)
        self.slots = self.blocks * SLOTS
        # Small entries, as finding them in memory takes longest.
        kind = np.uint16 if known.told <= 1 << 16 else np.int32
        self.after_one, self.after_two = (np.full(blocks * SLOTS, 0, kind) for _ in range(2))
        self.trust_two, self.trust_one = (np.full(blocks * 4, 1 << MIX_BITS - 2, np.int64) for _ in range(2))
        self.last = self.before = np.zeros(blocks, np.int64)
        self.situation = self.blocks

    def predict(self) -> tuple[np.ndarray, np.ndarray]:
        """Where the shares of the first two predictions end; the longest context comes first."""
        self.slot_one = self.slots + (self.last & SLOTS - 1)
        self.slot_two = self.slots + (self.last * 5 + self.before & SLOTS - 1)
        self.one, self.two = self.after_one.take(self.slot_one), self.after_two.take(self.slot_two)
        self.row = self.situation + (self.one == self.two) * len(self.blocks)
        self.first, self.next = self.trust_two.take(self.row), self.trust_one.take(self.row)
        # No share is ever empty, however sure the others are.
        return self.first, self.first + 1 + (((1 << MIX_BITS) - 2 - self.first) * self.next >> MIX_BITS)

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_neither: np.ndarray) -> None:
        """``by_two``, ``by_neither``: whether the first prediction came true, and whether neither of the first two did."""
        top = (1 << MIX_BITS) - LEAST
        self.trust_two[self.row] = self.first + (np.where(by_two, top, LEAST) - self.first >> RATE)
        self.trust_one[self.row] = np.where(by_two, self.next, self.next + (np.where(by_neither, LEAST, top) - self.next >> RATE))
        self.after_one[self.slot_one] = self.after_two[self.slot_two] = ids
        self.before, self.last = self.last, ids
        self.situation = self.blocks + ~by_neither * (2 * len(self.blocks))


def _encode_blocks(ids: np.ndarray, known: _Frequencies) -> list[bytes]:
    """``ids`` (blocks x steps) as one byte string per block."""
    blocks, steps = ids.shape
    model = _Model(blocks, known)
    low, width = np.zeros(blocks, np.int64), np.full(blocks, 1 << 3 * DIGIT, np.int64)
    # Row by row, as all blocks are about equally far. The first row takes a carry; an id takes three digits at most.
    digits, at = np.zeros((3 * steps + 4) * blocks, np.int32), np.arange(blocks) + blocks

    def put(some: np.ndarray | slice) -> None:
        own = low[some]
        digits[at[some]] = own >> 2 * DIGIT  # with its carry
        at[some] += blocks
        low[some] = (own & TWO_DIGITS - 1) << DIGIT

    for own in np.ascontiguousarray(ids.T):
        first, second = model.predict()
        by_two = own == model.two
        by_neither = ~(by_two | (own == model.one))
        begin = np.where(by_neither, second, np.where(by_two, 0, first))
        end = np.where(by_neither, 1 << MIX_BITS, np.where(by_two, first, second))
        unit = width >> MIX_BITS
        low += unit * begin
        unit = unit * (end - begin) >> ID_BITS
        place = np.where(by_neither, own, known.told)
        low += unit * known.begins.take(place)
        width = unit * known.shares.take(place)
        out = np.flatnonzero(width <= TWO_DIGITS)
        while len(out):
            put(out)
            width[out] <<= DIGIT
            out = out[width[out] <= TWO_DIGITS]
        model.learn(own, by_two, by_neither)
    for _ in range(3):
        put(slice(None))
    rows = at // blocks
    digits = digits.reshape(-1, blocks)[:rows.max()]
    while (carry := digits >> DIGIT).any():
        digits &= (1 << DIGIT) - 1
        digits[:-1] += carry[1:]
    packed = np.ascontiguousarray(digits.T, "<u2")
    return [packed[k, 1:rows[k]].tobytes() for k in range(blocks)]


def _decode_blocks(coded: list[bytes], steps: int, known: _Frequencies) -> np.ndarray:
    """The inverse of :func:`_encode_blocks`."""
    blocks = len(coded)
    model = _Model(blocks, known)
    digits = np.zeros((blocks, max(map(len, coded)) // 2 + 2), np.uint16)
    for k, data in enumerate(coded):
        digits[k, :len(data) // 2] = np.frombuffer(data, "<u2")
    digits = np.ascontiguousarray(digits.T, np.int32)
    value = digits[0].astype(np.int64) << 2 * DIGIT | digits[1].astype(np.int64) << DIGIT | digits[2]
    digits, width, at = digits.ravel(), np.full(blocks, 1 << 3 * DIGIT, np.int64), np.arange(blocks) + 3 * blocks
    id_at = np.repeat(np.arange(known.told, dtype=np.int32), known.share)
    out = np.zeros((steps, blocks), np.int32)
    for step in range(steps):
        first, second = model.predict()
        unit = width >> MIX_BITS
        by_two, by_neither = value < unit * first, value >= unit * second
        begin = np.where(by_neither, second, np.where(by_two, 0, first))
        end = np.where(by_neither, 1 << MIX_BITS, np.where(by_two, first, second))
        value -= unit * begin
        unit = unit * (end - begin) >> ID_BITS
        found = id_at.take(value // unit, mode="clip")
        place = np.where(by_neither, found, known.told)
        value -= unit * known.begins.take(place)
        width = unit * known.shares.take(place)
        more = np.flatnonzero(width <= TWO_DIGITS)
        while len(more):
            value[more] = value[more] << DIGIT | digits.take(at[more], mode="clip")
            at[more] += blocks
            width[more] <<= DIGIT
            more = more[width[more] <= TWO_DIGITS]
        own = np.where(by_neither, found, np.where(by_two, model.two, model.one)).astype(np.int64)
        model.learn(own, by_two, by_neither)
        out[step] = own
    return out.T


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[tuple[int, int, bytes]]]:
    """The ids' frequencies; and checksum, number of ids and code of each block of at most BLOCK ids."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"ids must lie between 0 and {MAX_ID}")
    steps = min(BLOCK, len(ids))
    padded = np.full(-(-len(ids) // BLOCK) * steps, ids[-1] if len(ids) else 0, np.int64)
    padded[:len(ids)] = ids
    levels = _Frequencies.levels_of(padded)
    known = _Frequencies(levels)
    padded, found = padded.reshape(-1, max(steps, 1)), []
    for begin in range(0, len(padded), LANES):
        for k, code in enumerate(_encode_blocks(padded[begin:begin + LANES], known), begin):
            own = ids[k * BLOCK:(k + 1) * BLOCK].astype("<u4")
            found.append((zlib.crc32(own.tobytes()), len(own), code))
    return zlib.compress(levels.tobytes()), found


def decode_ids(frequencies: bytes, blocks: list[tuple[int, int, bytes]]) -> np.ndarray:
    """The ids of consecutive blocks; a block that doesn't match its checksum is an error."""
    known, found = _Frequencies(np.frombuffer(zlib.decompress(frequencies), np.uint8)), []
    steps = max((n for _, n, _ in blocks), default=0)
    for begin in range(0, len(blocks), LANES):
        part = blocks[begin:begin + LANES]
        for k, ((crc, n, _), own) in enumerate(zip(part, _decode_blocks([c for *_, c in part], steps, known).astype("<u4"), strict=True), begin):
            if zlib.crc32(own[:n].tobytes()) != crc:
                raise ValueError(f"block {k} is damaged")
            found.append(own[:n])
    return np.concatenate(found) if found else np.zeros(0, "<u4")
