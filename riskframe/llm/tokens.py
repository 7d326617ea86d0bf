"""Token ids of whole texts, from a tokenizer file and a cache of recurring pieces.

A byte-level BPE tokenizer splits before every single space between two visible characters,
so the ids of a text are those of its pieces in order.  Most pieces recur: a batch of texts is
split and dictionary-encoded, and each distinct piece is looked up once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_PIECES = 700_000
CACHED_LENGTH = 40
DEFAULT_FILE = "byte_bpe_50k.json"
END_ID = 0
CHUNK_BYTES = 8 << 20
_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
_DOUBLE_BLANK = f"{_BLANK} | {_BLANK}"
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SINGLE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


class _Pieces(dict):
    """Ids of pieces after a given lead (a space or nothing), for up to ``CACHE_PIECES`` pieces."""

    def __init__(self, encoder: TokenEncoder, lead: str):
        super().__init__()
        self._encoder, self._lead = encoder, lead

    def __missing__(self, piece: str) -> bytes:
        ids = self._encoder.piece(self._lead, piece)
        if len(self) < CACHE_PIECES and len(piece) <= CACHED_LENGTH:
            self[piece] = ids
        return ids


class TokenEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, special-token strings as plain text.

    ``path`` is a tokenizer file; by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``, looked
    up in the process that encodes.
    """

    def __init__(self, path: str | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        self._tokenizer.encode_special_tokens = True
        self._line_break = self.whole("\n")
        self._spaced, self._bare = _Pieces(self, " "), _Pieces(self, "")

    def whole(self, text: str) -> bytes:
        """The ids of a text, all of it given to the tokenizer."""
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def piece(self, lead: str, piece: str) -> bytes:
        """The ids of a piece not seen before, from smaller ones where it has a sure boundary.

        A line break between visible characters stands alone, and marks that follow a letter or
        digit start anew.
        """
        if "\n" in piece:
            head, *lines = _SINGLE_BREAK.split(piece)
            if lines:
                return self._line_break.join([(self._spaced if lead else self._bare)[head],
                                              *map(self._bare.__getitem__, lines)])
        word = piece.rstrip(_MARKS)
        if word and len(word) < len(piece) and word[-1].isalnum():
            return (self._spaced if lead else self._bare)[word] + self._bare[piece[len(word):]]
        return self.whole(lead + piece)

    def documents(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of every document, in order: its text (none for null) and the end id."""
        texts = pc.fill_null(texts, "")
        chunk = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // CHUNK_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(texts)]
        for start, end in zip(bounds, bounds[1:], strict=False):
            yield from self._chunk(texts.slice(start, end - start))

    def _chunk(self, texts: pa.Array) -> list[bytes]:
        out = [b""] * len(texts)
        spread = pc.match_substring_regex(texts, _DOUBLE_BLANK).to_numpy(zero_copy_only=False)
        for has_double, at in ((False, np.flatnonzero(~spread)), (True, np.flatnonzero(spread))):
            if len(at):
                part = texts.take(pa.array(at))
                pieces = (pa.array([_SINGLE_SPACE.split(t) for t in part.to_pylist()], pa.list_(pa.string()))
                          if has_double else pc.split_pattern(part, " "))
                for k, ids in zip(at.tolist(), self._joined(pieces), strict=True):
                    out[k] = ids
        return out

    def _joined(self, texts: pa.ListArray) -> Iterator[bytes]:
        """Ids of texts given as lists of pieces; only a text's first piece has no space before it."""
        coded = texts.flatten().dictionary_encode()
        pieces, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().tolist()
        ids = list(map(self._spaced.__getitem__, pieces))
        stops = np.cumsum(pc.list_value_length(texts).to_numpy(), dtype=np.int64).tolist()
        for a, b in zip([0, *stops], stops, strict=False):
            yield (self._bare[pieces[codes[a]]] + b"".join([ids[c] for c in codes[a + 1:b]])
                   + END_ID.to_bytes(4, "little"))


@lru_cache(maxsize=1)
def process_encoder(path: str | None = None) -> TokenEncoder:
    """One encoder per Python process, so that later tasks find the pieces of earlier ones."""
    return TokenEncoder(path)
