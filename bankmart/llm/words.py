"""Words of many texts at once, as 64-bit hashes in NumPy arrays."""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for a NULL document id: sorts after every real one.
LAST_ID = 2 ** 63 - 1

# [\x20\x09-\x0D], the same set that bytes.split() and bytes.strip() use.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])

# Bytes of text that a worker turns into numbers at a time, which take many times their memory.
BLOCK = 1 << 17

# Words of more bytes are hashed by BLAKE2: long regular patterns can defeat a sum of powers.
_LONG = 255

_FACTOR = np.uint64(0x9E3779B97F4A7C17)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def document_key(column="doc_id") -> Column:
    """The document id as a long, with ``LAST_ID`` for NULL."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LAST_ID))


def unpacked(rows: DataFrame, columns: list[str], results: dict[str, Column], row: str = "row") -> DataFrame:
    """The ``columns`` held in struct ``row``, with ``results`` in place of those of the same name."""
    new = {name.lower() for name in results}
    return rows.select(*[F.col(row)[name].alias(name) for name in columns if name.lower() not in new],
                       *[value.alias(name) for name, value in results.items()])


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit permutation of each value."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 2 ** 64))


class Powers:
    """Powers of the hash factor and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = max(size, 2 * len(self.up))
            grown = []
            for factor in (_FACTOR, _inverse(_FACTOR)):
                powers = np.full(size, factor, np.uint64)
                powers[0] = 1
                grown.append(np.multiply.accumulate(powers))
            self.up, self.down = grown
        return self.up, self.down


POWERS = Powers()


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each text; NULL is empty."""
    texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data if data is not None else b"", np.uint8), offsets


def blocks(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each, at least one row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end


def hashed_words(texts: pa.Array, lower: bool = False, separators: bytes = BLANKS
                 ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The words of each text, hashed: its longest runs without ``separators``.

    Yields blocks ``(row, hashes, bounds)``: text ``row + i`` has the words
    ``hashes[bounds[i]:bounds[i + 1]]``. ``lower`` folds A-Z first. A text longer
    than a block is read in pieces, so only its hashes are held at once.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    data, offsets = text_buffers(texts)
    for row, end in blocks(offsets):
        found, counts, last = [], [], offsets[end]
        first = offsets[row]
        while first < last:
            stop = _word_end(data, first + BLOCK, last, values) if end == row + 1 else last
            inner = offsets[row:end] - first
            hashes, starts = _word_hashes(data[first:stop], inner[(inner >= 0) & (inner < stop - first)], values, lower)
            found.append(hashes)
            counts.append(np.searchsorted(starts, offsets[row:end + 1] - first))
            first = stop
        yield (row, np.concatenate(found) if found else np.empty(0, np.uint64),
               sum(counts) if counts else np.zeros(end - row + 1, np.int64))


def _word_end(data: np.ndarray, at: int, last: int, values: np.ndarray) -> int:
    """The first place from ``at`` on where no word goes on, at most ``last``."""
    while at < last:
        blank = np.flatnonzero(values[data[at:min(at + 4096, last)]] == 0)
        if len(blank):
            return at + int(blank[0])
        at += 4096
    return last


def _word_hashes(data: np.ndarray, texts: np.ndarray, values: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the words in some bytes; a new word starts wherever one of ``texts`` does."""
    part = values[data]
    filled = part != 0
    starts = filled.copy()
    starts[1:] &= ~filled[:-1]
    starts[texts] = filled[texts]
    starts = np.flatnonzero(starts)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    up, down = POWERS.to(len(part))
    part *= up[:len(part)]
    hashes = mix(np.add.reduceat(part, starts) * down[starts])
    lengths = np.add.reduceat(filled, starts, dtype=np.int32)
    for i in np.flatnonzero(lengths > _LONG):
        word = data[starts[i]:starts[i] + lengths[i]].tobytes()
        digest = blake2b(word.lower() if lower else word, digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, np.uint64)[0]
    return hashes, starts


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, one per start."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, np.uint64)
    for i in range(size if count else 0):
        total = total * _FACTOR + words[i:i + count]
    return mix(total)
