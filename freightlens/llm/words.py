"""Words of a text and their hashes, computed on whole arrays of bytes.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII
letters are compared in lower case.
"""

import numpy as np

_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
#: Lower-cases A-Z, keeps other word bytes and turns the rest into spaces.
FOLD = bytes(b if b in _WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def fold(text):
    """The UTF-8 bytes of a text or of its bytes in lower case, separators as spaces; null has none."""
    data = text if isinstance(text, bytes) else (text or "").encode("utf-8", "surrogatepass")
    return data.translate(FOLD)


def folded_words(text):
    """The words of a text as a list of bytes."""
    return fold(text).split()


def mix(values):
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def power_tables(length):
    """Powers of the hash base and of its inverse modulo 2**64."""
    if _powers.get("length", 0) < length:
        length = max(length, _SLICE // 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(length, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
        _powers["length"] = length
    return _powers["up"], _powers["down"]


def _slice_hashes(folded):
    """Byte positions at which words start, and the words' hashes."""
    data = np.frombuffer(folded, dtype=np.uint8)
    inside = data != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    if len(data) and inside[0]:
        starts = np.concatenate(([0], starts))
    if not len(starts):
        return starts, np.empty(0, dtype=np.uint64)
    up, down = power_tables(len(data))
    weighted = np.where(inside, data, 0).astype(np.uint64) * up[:len(data)]
    return starts, mix(np.add.reduceat(weighted, starts) * down[starts])


def located_hashes(folded):
    """Start bytes and 64-bit hashes of all words, in order; long texts are hashed slice by slice."""
    if len(folded) <= _SLICE:
        return _slice_hashes(folded)
    parts, at = [], 0
    while at < len(folded):
        end = folded.find(b" ", at + _SLICE)
        end = len(folded) if end < 0 else end
        starts, hashes = _slice_hashes(folded[at:end])
        parts.append((starts + at, hashes))
        at = end
    return tuple(map(np.concatenate, zip(*parts)))


def word_hashes(text):
    """A 64-bit hash of every word of a text, in order."""
    return located_hashes(fold(text))[1]


def shingle_hashes(hashes, size=5):
    """A hash for each run of ``size`` words; a shorter text is one shingle, an empty one none."""
    count = max(min(len(hashes), 1), len(hashes) - size + 1)
    total = np.full(count, min(len(hashes), size), dtype=np.uint64)
    for k in range(min(size, len(hashes))):
        total = mix(total * np.uint64(31) + hashes[k:k + count])
    return total
