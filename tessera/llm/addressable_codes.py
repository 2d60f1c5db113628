"""Directly addressable codes: variable-length integers with random access.

An id is cut into 8-bit chunks, lowest first. Level 0 stores the first chunk of every id,
level 1 the second chunk of the ids that need one, and so on. A bitmap per level marks the
ids that continue, and a rank directory holds the number of marks before every 512th place,
so the chunk of any id on the next level is found without reading the ids before it.

Layout, little-endian: ``DAC1``, the number of levels (u32), ids on each level (u32 each);
then for each level its chunks (u8), its bitmap padded to whole 64-byte blocks, and its
directory (u32 per block).
"""

from __future__ import annotations

import numpy as np

MAGIC = b"DAC1"
BLOCK = 512


def encode(ids: np.ndarray) -> bytes:
    """Codes of unsigned 32-bit ids."""
    rest, levels = np.asarray(ids, np.uint32), []
    while len(rest) or not levels:
        more = rest > 0xFF
        marks = np.packbits(more, bitorder="little")
        marks = np.pad(marks, (0, -len(marks) % (BLOCK // 8)))
        counts = np.bitwise_count(marks).reshape(-1, BLOCK // 8).sum(1, dtype=np.uint32)
        before = (np.cumsum(counts, dtype=np.uint32) - counts).astype("<u4")
        levels.append((len(rest), rest.astype(np.uint8).tobytes() + marks.tobytes() + before.tobytes()))
        rest = rest[more] >> np.uint32(8)
    header = np.array([len(levels), *(n for n, _ in levels)], "<u4").tobytes()
    return MAGIC + header + b"".join(body for _, body in levels)


class Codes:
    """Read access to encoded ids: ``codes[i]`` decodes one id, ``all()`` decodes every one."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a block of directly addressable codes")
        (levels,) = np.frombuffer(data, "<u4", 1, 4)
        sizes = np.frombuffer(data, "<u4", levels, 8)
        self.levels, at = [], 8 + 4 * int(levels)
        for n in map(int, sizes):
            blocks = -(-n // BLOCK)
            chunks = np.frombuffer(data, np.uint8, n, at)
            marks = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + n)
            before = np.frombuffer(data, "<u4", blocks, at + n + len(marks))
            self.levels.append((chunks, marks, before))
            at += n + len(marks) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for shift, (chunks, marks, before) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * shift)
            byte, bit = divmod(i, 8)
            if not marks[byte] >> bit & 1:
                break
            block = i // BLOCK
            full = marks[block * BLOCK // 8:byte]
            i = int(before[block]) + int(np.bitwise_count(full).sum()) + int(marks[byte] & (1 << bit) - 1).bit_count()
        return value

    def all(self) -> np.ndarray:
        values = np.zeros(0, np.uint32)
        for chunks, marks, _ in reversed(self.levels):
            level = chunks.astype(np.uint32)
            level[np.unpackbits(marks, count=len(chunks), bitorder="little").view(bool)] |= values << np.uint32(8)
            values = level
        return values
