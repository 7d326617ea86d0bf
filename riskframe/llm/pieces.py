"""Encoding texts with a SentencePiece BPE model by vectorised merge rounds, and decoding them.

The text is cut wherever no piece of the model has the two characters side by side; no merge can cross
such a place.  Each distinct stretch of a batch is encoded once.  All stretches lie in one flat array of
symbols.  A round finds the best pair of every stretch and merges it wherever the model would merge it
before any other pair, from the left; then the arrays are compacted, and finished stretches leave.  The
rounds end when no pair is left.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.terms import chunks
from riskframe.session import table_path

DEFAULT_FILE = "piece_bpe_32k.model"
SPACE = "▁"
KNOWN_STRETCHES = 500_000
_NEVER = np.iinfo(np.int64).max
_DIGESTS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def _characters(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 text and the byte at which each starts."""
    points = np.frombuffer(data.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), "<u4")
    return points, np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of consecutive runs that begin at ``starts``."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(sizes.sum())


class PieceCoder:
    """Encodes and decodes like the model's own library, for BPE models without user-defined pieces.

    ``path`` is a model file; by default ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``, looked up in the
    process that encodes.
    """

    def __init__(self, path: str | None = None):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        self.model, self.size = model, model.get_piece_size()
        ids = range(self.size)
        pieces = {model.id_to_piece(i): i for i in ids if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        scores = np.array([model.get_score(i) for i in ids])
        rank = np.unique(-scores, return_inverse=True)[1]

        self._symbols = np.arange(0x110000) + self.size  # a character that is no piece is a symbol of its own
        for piece, i in pieces.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        splits = {}
        for piece, i in pieces.items():
            for k in range(1, len(piece)):
                parts = [pieces.get(p, self.size + ord(p) if len(p) == 1 else None) for p in (piece[:k], piece[k:])]
                if None not in parts:
                    splits[parts[0] << 32 | parts[1]] = (int(rank[i]), i)
        self._pairs = np.array([*sorted(splits), _NEVER])
        self._merged = np.array([*(splits[k] for k in sorted(splits)), (_NEVER, 0)])

        joint = sorted({c for p in pieces if len(p) > 1 for c in p})
        self._column = np.zeros(0x110000, np.int32)
        self._column[[ord(c) for c in joint]] = np.arange(1, len(joint) + 1)
        self._adjacent = np.zeros((len(joint) + 1, len(joint) + 1), bool)
        for piece in pieces:
            at = self._column[[ord(c) for c in piece]]
            self._adjacent[at[:-1], at[1:]] = True

        # Ids of a character that is no piece: those of its bytes if the model has them, else the unknown id.
        self._bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self._surface = pa.array([
            int(model.id_to_piece(i)[1:-1], 16).to_bytes() if model.is_byte(i) else b"" if model.is_control(i)
            else model.decode([i]).encode() if model.is_unknown(i)
            else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids], pa.binary())
        self._normal = np.isin(np.arange(self.size), list(pieces.values()))
        self._has_prefix = model.normalize("a").startswith(SPACE)
        self._known = pa.array([], pa.large_binary()), np.empty(0, np.int64), np.empty(0, np.int64)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and piece for pairs of symbols; ``_NEVER`` where they don't merge."""
        keys = left << 32 | right
        at = np.searchsorted(self._pairs, keys)
        return np.where((self._pairs[at] == keys)[:, None], self._merged[at], (_NEVER, 0))

    def _merge(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that are left of each stretch, in order, and their number."""
        name = np.repeat(np.arange(len(sizes)), sizes)
        done = []

        def pairs(at: np.ndarray) -> np.ndarray:
            """Rank and piece of the pairs that start at the given places; none across stretches."""
            after = np.minimum(at + 1, len(symbols) - 1)
            found = self._lookup(symbols[at], symbols[after])
            found[(name[at] != name[after]) | (after == at)] = (_NEVER, 0)
            return found

        pair = pairs(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.diff(name, prepend=-1))
            lengths = np.diff(starts, append=len(symbols))
            best = np.repeat(np.minimum.reduceat(pair[:, 0], starts), lengths)
            open_ = best != _NEVER
            if not open_.all():
                done.append((name[~open_], symbols[~open_]))
                name, symbols, pair, best = name[open_], symbols[open_], pair[open_], best[open_]
                if not len(symbols):
                    break
            # Of overlapping places every other one merges, from the left.
            at = np.flatnonzero(pair[:, 0] == best)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            # A merge can make a pair that comes before the next place; later places of that stretch then wait.
            piece, last = pair[at, 1], len(symbols) - 1
            touching = np.diff(at, prepend=-9) == 2
            before = np.where(touching, np.roll(piece, 1), symbols[np.maximum(at - 1, 0)])
            left = np.where((at > 0) & (name[at - 1] == name[at]), self._lookup(before, piece)[:, 0], _NEVER)
            after = np.minimum(at + 2, last)
            right = np.where((at + 2 <= last) & (name[after] == name[at]), self._lookup(piece, symbols[after])[:, 0], _NEVER)
            stops = np.cumsum(np.minimum(left, right) <= best[at])
            first = np.flatnonzero(np.diff(name[at], prepend=-1))
            earlier = np.concatenate(([0], stops[:-1]))
            at = at[earlier == np.repeat(earlier[first], np.diff(first, append=len(at)))]

            symbols[at] = pair[at, 1]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            changed[np.maximum(at - 1, 0)] = True
            changed[np.maximum(at - 2, 0)] = True  # the pair before, if the symbol between went into another merge
            name, symbols, pair, changed = name[stays], symbols[stays], pair[stays], np.flatnonzero(changed[stays])
            pair[changed] = pairs(changed)
        if not done:
            return symbols, sizes
        name, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(name, kind="stable")], np.bincount(name, minlength=len(sizes))

    def _with_bytes(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids for symbols, with characters that are no piece spelled out."""
        odd = np.flatnonzero(symbols >= self.size)
        if not len(odd):
            return symbols, sizes
        spelled = [[self._bytes[b] for b in chr(c).encode("utf-8", "surrogatepass")] if self._bytes else [self.model.unk_id()]
                   for c in (symbols[odd] - self.size).tolist()]
        width = np.ones(len(symbols), np.int64)
        width[odd] = [len(s) for s in spelled]
        ids = np.repeat(symbols, width)
        ids[_spread((np.cumsum(width) - width)[odd], width[odd])] = np.concatenate(spelled)
        ends = np.concatenate(([0], np.cumsum(width)))[np.concatenate(([0], np.cumsum(sizes)))]
        return ids, np.diff(ends)

    def _stretch_ids(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The place of each stretch in a list of stretches, and the ids and sizes of that list.

        Up to ``KNOWN_STRETCHES`` are remembered from batch to batch; most of a text consists of them.
        """
        known, ids, sizes = self._known
        place = pc.fill_null(pc.index_in(distinct, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        new = np.flatnonzero(place < 0)
        if len(new):
            place[new] = len(known) + np.arange(len(new))
            fresh = distinct.take(pa.array(new))
            points, places = _characters(b"".join(fresh.to_pylist()))
            ends = np.cumsum(pc.binary_length(fresh).to_numpy())
            new_ids, new_sizes = self._with_bytes(*self._merge(
                self._symbols[points], np.diff(np.searchsorted(places, ends), prepend=0)))
            ids, sizes = np.concatenate((ids, new_ids)), np.concatenate((sizes, new_sizes))
            if len(ids) <= 8 * KNOWN_STRETCHES >= 8 * len(sizes):
                self._known = pa.concat_arrays([known, fresh]), ids, sizes
        return place, ids, sizes

    def encode(self, texts: list[bytes], end_id: bool = True) -> pa.ListArray:
        """Ids of UTF-8 texts, each with the model's end id if wanted."""
        parts = [self.model.normalize(t.decode("utf-8", "replace")).encode() for t in texts]
        data, ends = b"".join(parts), np.cumsum([len(p) for p in parts], dtype=np.int64)
        points, places = _characters(data)
        column = self._column[points]
        cut = np.ones(len(points), bool)
        cut[1:] = ~self._adjacent[column[:-1], column[1:]]
        cut[np.searchsorted(places, ends[:-1][ends[:-1] < len(data)])] = True
        bounds = np.append(places[cut], len(data)) if len(data) else np.zeros(1, np.int64)
        stretches = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        place, ids, sizes = self._stretch_ids(stretches.dictionary)
        code = place[stretches.indices.to_numpy()]
        flat = ids[_spread((np.cumsum(sizes) - sizes)[code], sizes[code])]
        upto = np.concatenate(([0], np.cumsum(sizes[code])))[np.searchsorted(bounds[:-1], ends)]
        if end_id:
            flat = np.insert(flat, upto, self.model.eos_id())
            upto = upto + np.arange(1, len(texts) + 1)
        return pa.ListArray.from_arrays(np.concatenate(([0], upto)).astype(np.int32), pa.array(flat.astype(np.int32)))

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """The texts of lists of ids, in UTF-8."""
        flat, ends = ids.flatten(), np.concatenate(([0], np.cumsum(ids.value_lengths().to_numpy())))
        surfaces = self._surface.cast(pa.large_binary()).take(flat)
        data = surfaces.buffers()[2]
        data = data.to_pybytes() if data else b""
        places = np.frombuffer(surfaces.buffers()[1], np.int64, len(flat) + 1)[ends] if len(flat) else ends
        values, out = flat.to_numpy(), []
        for k, (a, b) in enumerate(zip(places, places[1:], strict=False)):
            text, first = data[a:b], values[ends[k]] if ends[k] < ends[k + 1] else self.model.eos_id()
            try:
                text.decode()
                plain = self._normal[first] or not text
            except UnicodeDecodeError:
                plain = False
            if not plain:  # bytes that are no text, or a list that does not start like a text
                text = self.model.decode(values[ends[k]:ends[k + 1]].tolist()).encode()
            elif self._has_prefix:
                text = text.removeprefix(b" ")
            out.append(text)
        return out


@lru_cache(maxsize=1)
def process_coder(path: str | None = None) -> PieceCoder:
    """One coder per Python process."""
    return PieceCoder(path)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the ids of each whole text with the end id.

    A null or empty text has the end id alone.  Repeated rows and null ``doc_id``s are kept; an empty table
    gives no rows.  Only ``doc_id`` and ``text`` are read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = process_coder(model_path)
        for batch in batches:
            for start, texts in chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), coder.encode(texts)], ["doc_id", "ids"])
    return _texts(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; null ids give an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = process_coder(model_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(coder.decode(batch.column(1)), pa.binary()).cast(pa.string())], ["doc_id", "text"])
    ids = F.coalesce(F.col("ids"), F.array()).cast("array<int>").alias("ids")
    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), ids).mapInArrow(run, "doc_id long, text string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _digests(model_path: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = process_coder(model_path)
        numbers = pa.array([f"{i} ".encode() for i in range(coder.size)], pa.large_binary())
        for batch in batches:
            for start, texts in chunks(batch.column(1)):
                ids = coder.encode(texts)
                spelled, ends = numbers.take(ids.values), ids.offsets.to_numpy()
                places = np.frombuffer(spelled.buffers()[1], np.int64)[ends].tolist()
                data = memoryview(spelled.buffers()[2])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(texts)), pa.array(np.diff(ends).astype(np.int64)),
                    pa.array([sha256(data[a:b - 1]).hexdigest() for a, b in zip(places, places[1:], strict=False)]),
                    pa.array([sha256(t).hexdigest() for t in coder.decode(ids)]),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return run


def encoded_digests(spark: SparkSession, data_root: str) -> DataFrame:
    """Encode all ``documents``, decode them again, and return each one's number of ids and checksums of
    the ids and of the decoded text."""
    return _texts(spark.read.parquet(table_path(data_root, "documents"))).mapInArrow(_digests(None), _DIGESTS)
