"""Terms of whole texts as flat Arrow arrays, split by byte class in UTF-8.

Terms are runs of ASCII letters and all characters beyond ASCII, on request with digits; only A-Z are
lower-cased.  All bytes of a character beyond ASCII are 128 or more, so byte tables follow these rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
_LOWER = bytes(range(256)).lower()


def byte_classes(ascii_characters: str = string.ascii_letters) -> bytes:
    """A table that maps the bytes of terms to 1 and all others to 0."""
    inside = {*ascii_characters.encode(), *range(128, 256)}
    return bytes(int(b in inside) for b in range(256))


LETTERS = byte_classes()
LETTERS_AND_DIGITS = byte_classes(string.ascii_letters + string.digits)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts (null: empty) of about ``limit`` bytes together, with the place of the first."""
    texts = pc.fill_null(texts.cast(pa.binary()), b"")
    total = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    bounds = [0, *(np.flatnonzero(np.diff(total // limit)) + 1).tolist(), len(texts)]
    for start, end in zip(bounds, bounds[1:], strict=False):
        if start < end:
            yield start, texts.slice(start, end - start).to_pylist()


def flat_terms(texts: list[bytes], classes: bytes, least: int = 1) -> tuple[pa.Array, np.ndarray]:
    """The terms of at least ``least`` bytes of all texts in order, and the index of each one's text."""
    joined = b" ".join(texts)
    inside = np.frombuffer(b"\0" + joined.translate(classes) + b"\0", np.bool_)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    # Terms and the gaps between them take turns.
    spans = pa.Array.from_buffers(pa.large_binary(), max(len(edges) - 1, 0), [
        None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(joined.translate(_LOWER))])
    starts, ends = edges[::2], edges[1::2]
    wanted = np.flatnonzero(ends - starts >= least)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    upto = np.searchsorted(starts[wanted], text_ends)
    owner = np.repeat(np.arange(len(texts)), np.diff(upto, prepend=0))
    return spans.take(pa.array(2 * wanted)).cast(pa.binary()), owner
