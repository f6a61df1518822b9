"""Words of many texts at once, as Arrow arrays.

Words are told apart by bytes, which is exact for UTF-8 as long as only
ASCII characters part them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that is worked on at once, in bytes.
BLOCK = 8 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def in_blocks(batches: Iterator[pa.RecordBatch], text: str, most: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts add up to ``most`` bytes at the utmost; a longer text comes alone."""
    for batch in batches:
        ends, start = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(start, end - start)
            start = end


def bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of all bytes that is true within the ranges, ends included."""
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


def split_words(texts: pa.Array, inside: np.ndarray, breaks: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of the texts with A-Z lower-cased, the text that each is from, and the piece.

    ``inside`` tells the bytes that words are made of; ``breaks`` those that
    end a piece, as the end of a text does. A line feed must not be inside.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")[0].as_buffer()
    data = _LOWER[np.frombuffer(whole, np.uint8)]
    within = inside[data]
    edges = np.flatnonzero(np.diff(within, prepend=False, append=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[within]))
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    of_text = np.searchsorted(text_ends, starts, side="right")
    pieces = of_text if breaks is None else of_text + np.cumsum(breaks[data], dtype=np.int64)[starts]
    return words, of_text, pieces
