"""Text normalisation by a sentencepiece model's compiled character map, keeping byte positions.

The map is a double-array trie over UTF-8 bytes followed by the replacement strings. At each
position of the text the longest prefix in the trie is replaced; else one character is copied.
"""

from __future__ import annotations

import struct

import numpy as np

SPACE_MARK = "▁"


class CharMap:
    """``compiled`` is the map as the model stores it; an empty one copies every character."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self.strings = compiled[4 + size:]

    def _longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest prefix of ``text[at:]`` in the trie, and its replacement."""
        found, unit = None, self.units[0]
        node = unit >> 10 << ((unit & 0x200) >> 6)
        for k in range(at, len(text)):
            node ^= text[k]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != text[k]:
                break
            node ^= unit >> 10 << ((unit & 0x200) >> 6)
            if unit >> 8 & 1:
                begin = self.units[node] & 0x7FFFFFFF
                found = k + 1 - at, self.strings[begin:self.strings.index(b"\0", begin)]
        return found

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the byte of ``text`` it comes from."""
        if not self.units:
            return text, np.arange(len(text) + 1)
        out, source, at = [], [], 0
        while at < len(text):
            found = self._longest(text, at)
            if found is None:
                width = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                found = width, text[at:at + width]
            out.append(found[1])
            source += [at] * len(found[1])
            at += found[0]
        return b"".join(out), np.array([*source, len(text)])
