"""A byte-level BPE vocabulary file, read once on the driver and sent to the tasks.

The file's size is bounded by its vocabulary, not by the data.
"""

from __future__ import annotations

import functools
import json

import regex

# The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    r"| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the rest from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """Token ids, merge ranks and token bytes of one vocabulary file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        ids = spec["model"]["vocab"]
        letters = byte_letters()
        value = {letter: b for b, letter in enumerate(letters)}
        self.byte_ids = [ids[letter] for letter in letters]
        # pair of ids -> (rank, id of the merged token)
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.token_bytes = {i: bytes(value[c] for c in token) for token, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: s.encode() for s, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self._special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def pieces(self, text: str) -> list[str]:
        """The text's pre-tokens in order; a special token's string is a piece of its own."""
        if self._special is None or not self._special.search(text):
            return PIECES.findall(text)
        out = []
        for part in self._special.split(text):
            if part in self.special:
                out.append(part)
            else:
                out += PIECES.findall(part)
        return out


@functools.lru_cache(maxsize=2)
def parse(content: str) -> Vocabulary:
    """The parsed vocabulary, kept for the later tasks of a worker."""
    return Vocabulary(content)


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
