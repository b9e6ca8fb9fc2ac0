"""Adaptive range coder for token ids that codes many blocks side by side.

Each id is predicted from the two ids before it (order 2), the one before it
(order 1) and the block's ids so far (order 0). The three predictions are mixed
with weights that follow how often each was right, and the mix's share for the
id narrows the coder's range. Every block starts from the same empty state, so
blocks can be read by themselves. One numpy step codes one id of every block.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 8192
CONTEXTS = 4096
FULL, SMALL = np.uint64(1 << 48), np.uint64(1 << 32)
U16, U32, U48 = np.uint64(16), np.uint64(32), np.uint64(48)
#: Classes of ids for order 0: four to each doubling, equally likely within.
STARTS = np.array([0, 4, 8, 12] + [(4 + q) << (k - 2) for k in range(4, 16) for q in range(4)])
SHIFTS = np.array([2] * 4 + [k - 2 for k in range(4, 16) for _ in range(4)])
CLASS = (np.searchsorted(STARTS, np.arange(1 << 16), "right") - 1).astype(np.uint8)
GAIN = 16
MOST = 1000
RISE = (np.arange(len(STARTS) + 1)[None, :] > np.arange(len(STARTS))[:, None]).astype(np.int32) * GAIN


class Mixer:
    """Predictions and mixing weights of ``lanes`` blocks."""

    def __init__(self, lanes: int) -> None:
        self.row = np.arange(lanes)
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        # Predicted id * 4 + trust (0: none yet, up to 3) of each context.
        self.one = np.zeros(lanes * CONTEXTS, np.int32)
        self.two = np.zeros(lanes * CONTEXTS, np.int32)
        # Times that order 2, order 1 and order 0 were needed, by both trusts.
        self.right = np.ones((lanes * 16, 3), np.int64)
        self.sums = np.tile(np.arange(len(STARTS) + 1, dtype=np.int32) * 8, (lanes, 1))

    def predict(self) -> None:
        """Set the predicted ids and the bounds of the three shares."""
        base = self.row * CONTEXTS
        self.at_one = base + (self.last * 40503 >> 3 & CONTEXTS - 1)
        self.at_two = base + ((self.last * 40503 ^ self.before * 30011) >> 2 & CONTEXTS - 1)
        self.of_one, self.of_two = self.one[self.at_one], self.two[self.at_two]
        self.mix = self.row * 16 + (self.of_two & 3) * 4 + (self.of_one & 3)
        seen = self.right[self.mix]
        unit = (1 << 32) // seen.sum(1)
        self.end_two = seen[:, 0] * unit
        self.end_one = self.end_two + seen[:, 1] * unit
        self.rest = (1 << 32) - self.end_one

    def share(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of each id's share of 2**32."""
        self.hit_two, self.hit_one = self._hits(ids)
        kind = CLASS[ids]
        total = self.sums[:, -1].astype(np.int64)
        low = self.rest * self.sums[self.row, kind] // total
        high = self.rest * self.sums[self.row, kind + 1] // total
        size = high - low >> SHIFTS[kind]
        start = self.end_one + low + (ids - STARTS[kind]) * size
        start = np.where(self.hit_one, self.end_two, np.where(self.hit_two, 0, start))
        size = np.where(self.hit_one, self.end_one - self.end_two, np.where(self.hit_two, self.end_two, size))
        return start, size

    def find(self, value: np.ndarray) -> np.ndarray:
        """Ids whose shares hold ``value``."""
        total = self.sums[:, -1].astype(np.int64)
        inner = np.maximum(value - self.end_one, 0)
        # The class is the last whose start does not exceed the value.
        scaled = ((inner + 1) * total - 1) // self.rest
        kind = np.minimum((self.sums[:, 1:] <= scaled[:, None]).sum(1), len(STARTS) - 1)
        low = self.rest * self.sums[self.row, kind] // total
        high = self.rest * self.sums[self.row, kind + 1] // total
        width = np.maximum(high - low >> SHIFTS[kind], 1)
        ids = STARTS[kind] + np.minimum((inner - low) // width, (1 << SHIFTS[kind]) - 1)
        return np.where(value < self.end_two, self.of_two >> 2, np.where(value < self.end_one, self.of_one >> 2, ids))

    def _hits(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        two = (self.of_two >> 2 == ids) & (self.of_two & 3 > 0)
        return two, (self.of_one >> 2 == ids) & (self.of_one & 3 > 0) & ~two

    def learn(self, ids: np.ndarray) -> None:
        needed = np.where(self.hit_two, 0, np.where(self.hit_one, 1, 2))
        self.right[self.mix, needed] += 1
        full = self.mix[self.right[self.mix].sum(1) > 255]
        if len(full):
            self.right[full] = self.right[full] + 1 >> 1
        for table, at, old in ((self.one, self.at_one, self.of_one), (self.two, self.at_two, self.of_two)):
            trust = old & 3
            same = (old >> 2 == ids) & (trust > 0)
            table[at] = np.where(same, old + (trust < 3), np.where(trust > 1, old - 1, ids * 4 + 1))
        self.sums += RISE[CLASS[ids]]
        if len(full := np.nonzero(self.sums[:, -1] > MOST)[0]):
            counts = np.diff(self.sums[full], axis=1) + 1 >> 1
            self.sums[full, 1:] = np.cumsum(counts, 1)
        self.before, self.last = self.last, ids


def _settle(low: np.ndarray, span: np.ndarray, shift) -> None:
    """Shift settled 16-bit words out of all ranges; ``shift`` gets the lanes."""
    lanes = np.nonzero(((low ^ (low + span)) < FULL) | (span < SMALL))[0]
    while len(lanes):
        a, b = low[lanes], span[lanes]
        b = np.where((a ^ (a + b)) < FULL, b, -a & (SMALL - np.uint64(1)))
        shift(lanes, a >> U48)
        a, b = a << U16, b << U16
        low[lanes], span[lanes] = a, b
        lanes = lanes[((a ^ (a + b)) < FULL) | (b < SMALL)]


def encode(ids: np.ndarray) -> bytes:
    """Blocks of up to ``BLOCK`` ids (each below 65,536), one after the other.

    A block is its number of ids, number of bytes and CRC-32 of both the ids and
    the bytes (four little-endian 32-bit numbers), then the bytes.
    """
    if not len(ids):
        return b""
    if ids.min() < 0 or ids.max() >= 1 << 16:
        raise ValueError("ids must lie between 0 and 65,535")
    lanes, steps = -(-len(ids) // BLOCK), min(BLOCK, len(ids))
    padded = np.zeros(lanes * steps, np.int64)
    padded[: len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(lanes, steps).T)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    out = np.zeros((lanes, 3 * steps + 8), "<u2")
    size = np.zeros(lanes, np.int64)

    def shift(rows: np.ndarray, words: np.ndarray) -> None:
        out[rows, size[rows]] = words
        size[rows] += 1

    mixer = Mixer(lanes)
    for column in columns:
        mixer.predict()
        start, share = mixer.share(column)
        unit = span >> U32
        low += start.astype(np.uint64) * unit
        span = share.astype(np.uint64) * unit
        _settle(low, span, shift)
        mixer.learn(column)
    for k in range(4):
        shift(mixer.row, low >> np.uint64(48 - 16 * k) & np.uint64(0xFFFF))
    blocks = []
    for k in range(lanes):
        own = ids[k * steps : (k + 1) * steps].astype("<u2").tobytes()
        data = out[k, : size[k]].tobytes()
        head = np.array([len(own) // 2, len(data), zlib.crc32(own), zlib.crc32(data)], "<u4")
        blocks += [head.tobytes(), data]
    return b"".join(blocks)


def decode(data: bytes) -> np.ndarray:
    """Ids of all blocks in ``data``; a ``ValueError`` if a checksum fails."""
    heads, parts, at = [], [], 0
    while at < len(data):
        head = np.frombuffer(data, "<u4", 4, at).tolist()
        parts.append(data[at + 16 : at + 16 + head[1]])
        if zlib.crc32(parts[-1]) != head[3]:
            raise ValueError(f"block {len(heads)} is damaged")
        heads.append(head)
        at += 16 + head[1]
    if not heads:
        return np.zeros(0, np.int64)
    lanes, steps = len(heads), max(h[0] for h in heads)
    words = np.zeros((lanes, max(map(len, parts)) // 2 + 4), np.uint64)
    for k, part in enumerate(parts):
        words[k, : len(part) // 2] = np.frombuffer(part, "<u2")
    code = words[:, 0] << U48 | words[:, 1] << U32 | words[:, 2] << U16 | words[:, 3]
    place = np.full(lanes, 4)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))

    def shift(rows: np.ndarray, _: np.ndarray) -> None:
        code[rows] = code[rows] << U16 | words[rows, np.minimum(place[rows], words.shape[1] - 1)]
        place[rows] += 1

    mixer = Mixer(lanes)
    columns = np.zeros((steps, lanes), np.int64)
    for column in columns:
        mixer.predict()
        unit = span >> U32
        value = np.minimum((code - low) // unit, SMALL - np.uint64(1)).astype(np.int64)
        column[:] = mixer.find(value)
        start, share = mixer.share(column)
        low += start.astype(np.uint64) * unit
        span = share.astype(np.uint64) * unit
        _settle(low, span, shift)
        mixer.learn(column)
    blocks = [columns[: h[0], k] for k, h in enumerate(heads)]
    for k, (block, head) in enumerate(zip(blocks, heads)):
        if zlib.crc32(block.astype("<u2").tobytes()) != head[2]:
            raise ValueError(f"block {k} does not give back its ids")
    return np.concatenate(blocks)
