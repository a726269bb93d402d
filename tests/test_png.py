"""The PNG decoder on images made up for the test."""

import struct
import zlib

import numpy as np
import pytest

from boxwatch.functions.png import decode_png


def encoded(pixels: np.ndarray, interlace: int) -> bytes:
    """An RGB image whose rows hold differences to the row above, in one pass or in the seven of an interlaced file."""
    pattern = ["16462646", "77777777", "56565656", "77777777", "36463646", "77777777", "56565656", "77777777"]
    height, width, _ = pixels.shape
    raw = b""
    for number in "1234567" if interlace else " ":
        rows = [[pixels[y, x] for x in range(width) if not interlace or pattern[y % 8][x % 8] == number]
                for y in range(height)]
        rows = np.array([row for row in rows if row], np.uint8)
        if rows.size:
            change = np.diff(rows, axis=0, prepend=np.zeros_like(rows[:1]))
            raw += b"".join(b"\x02" + row.tobytes() for row in change)
    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, interlace)
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
        for kind, body in ((b"IHDR", header), (b"IDAT", zlib.compress(raw)), (b"IEND", b"")))


@pytest.mark.parametrize("interlace", [0, 1])
@pytest.mark.parametrize("shape", [(1, 1), (3, 2), (8, 8), (19, 13)])
def test_all_pixels_come_back(shape, interlace):
    pixels = np.random.default_rng(4).integers(0, 256, (*shape, 3), dtype=np.uint8)
    height, width = shape
    got = decode_png(encoded(pixels, interlace))
    assert got is not None and got[:2] == (width, height) and (got[2] == pixels).all()
