"""SentencePiece encoding and decoding in numpy batches.

Words of equal length advance together.  A substring is looked up by its hash among the sorted
hashes of the vocabulary.  How the best pieces are chosen depends on the model file:

* *Unigram* models: Viterbi.  For every end position, the vectorised maximum over all pieces that
  end there gives the best score and a backpointer; the pointers are followed from the end.
* *BPE* models: their scores rank merges and do not add up, so the best-scored neighbouring pair
  of every word is merged until none is left, again for all words of a length at once.

Characters outside the vocabulary become byte pieces if the model has them, else the unknown piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNIGRAM, BPE = 1, 2
#: Words above this length (in characters) go to the sentencepiece library, one by one.
LONG_WORD = 400
#: Distinct words whose pieces a Python worker keeps at a time.
CACHED_WORDS = 300_000
#: Characters of words that advance together.
BATCH_CHARS = 1 << 18

_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.float32(-np.inf)


def _fields(data: bytes) -> Iterator[tuple[int, object]]:
    """(number, value) of the fields of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at : at + size]
            at += size


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hash of each row of character codes."""
    value = np.zeros(len(codes), np.uint64)
    for column in codes.T:
        value = value * _BASE + column
    return value


class PieceModel:
    """Vocabulary and settings of a model file."""

    def __init__(self, path: str):
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        message = list(_fields(self.library.serialized_model_proto()))
        trainer = dict(_fields(next((v for k, v in message if k == 2), b"")))
        normalizer = dict(_fields(next((v for k, v in message if k == 3), b"")))
        self.kind = trainer.get(3, UNIGRAM)
        if self.kind not in (UNIGRAM, BPE) or normalizer.get(1, b"identity") != b"identity" or normalizer.get(4, 1):
            raise ValueError("only unigram and BPE models that leave the text as it is can be used")
        self.prefix = bool(normalizer.get(3, 1))
        n = self.library.get_piece_size()
        self.pieces = [self.library.id_to_piece(i) for i in range(n)]
        self.unknown = self.library.unk_id()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i) for i in range(n)]
        self.bytes = {i: bytes([int(p[3:5], 16)]) for i, p in enumerate(self.pieces) if self.library.is_byte(i)}
        self.byte_ids = {v[0]: k for k, v in self.bytes.items()}
        normal = [i for i in range(n) if not special[i] and self.pieces[i]]
        self.longest = max((len(self.pieces[i]) for i in normal), default=1)
        keys = np.array([int(_hash(_codes([self.pieces[i]]))[0]) for i in normal], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(normal, np.int32)[order]
        self.scores = np.array([self.library.get_score(i) for i in normal], np.float32)[order]
        self.unknown_score = np.float32(self.scores.min() - 10) if len(normal) else np.float32(0)
        self.known: dict[str, bytes] = {}

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the pieces with these hashes; -1 and -inf where there is none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        found = self.keys[at] == hashes
        return np.where(found, self.ids[at], -1), np.where(found, self.scores[at], _NONE)

    def _spell(self, char: str) -> list[int]:
        """A character that is no piece."""
        data = char.encode("utf-8", "replace")
        return [self.byte_ids[b] for b in data] if len(self.byte_ids) == 256 else [self.unknown]

    def _tokens(self, words: list[str], bounds: np.ndarray, ids: np.ndarray) -> list[bytes]:
        """Ids of words cut at ``bounds``, as the bytes of 32-bit numbers."""
        data, width = ids.astype(np.int32).tobytes(), 4 * ids.shape[1]
        out = [data[i : i + width] for i in range(0, len(data), width)]
        for i in np.flatnonzero((ids < 0).any(1)):
            spelled = ([t] if t >= 0 else self._spell(words[i][e]) for t, e in zip(ids[i].tolist(), bounds[i].tolist()))
            flat = [t for part in spelled for t in part]
            if len(self.byte_ids) < 256:  # neighbouring unknown characters are one unknown piece
                flat = [t for k, t in enumerate(flat) if t != self.unknown or not k or flat[k - 1] != t]
            out[i] = np.array(flat, np.int32).tobytes()
        return out

    def _merge(self, words: list[str]) -> Iterator[tuple[int, bytes]]:
        """BPE: merge the best pair of every word, until no pair is a piece."""
        codes = _codes(words)
        n, length = codes.shape
        sums = np.zeros((n, length + 1), np.uint64)
        for i in range(length):
            sums[:, i + 1] = sums[:, i] * _BASE + codes[:, i]
        power = np.cumprod(np.append(np.uint64(1), np.full(length, _BASE)), dtype=np.uint64)

        def look(row, a, b):
            return self.probe(sums[row, b] - sums[row, a] * power[b - a])

        rows = np.arange(n)
        bounds = np.tile(np.arange(length + 1), (n, 1))
        pairs = np.stack([look(rows, bounds[:, i], bounds[:, i + 2])[1] for i in range(length - 1)], 1) if length > 1 else np.zeros((n, 0), np.float32)
        while len(rows):
            if pairs.shape[1]:
                best = pairs.argmax(1)  # the leftmost of equal ones
                done = pairs[np.arange(len(rows)), best] == _NONE
            else:
                done = np.ones(len(rows), bool)
            ended = np.flatnonzero(done)
            if len(ended):
                edges = bounds[ended]
                ids = np.stack([look(rows[ended], edges[:, i], edges[:, i + 1])[0] for i in range(edges.shape[1] - 1)], 1)
                yield from zip(rows[ended].tolist(), self._tokens([words[r] for r in rows[ended]], edges, ids))
            rows, bounds, pairs = rows[~done], bounds[~done], pairs[~done]
            if not len(rows):
                return
            best, at = best[~done], np.arange(len(rows))
            keep = np.ones(bounds.shape, bool)
            keep[at, best + 1] = False
            bounds = bounds[keep].reshape(len(rows), -1)
            keep = np.ones(pairs.shape, bool)
            keep[at, best] = False
            pairs = pairs[keep].reshape(len(rows), -1)
            for shift in (-1, 0):  # the merged piece with its left and right neighbour
                i = best + shift
                ok = np.flatnonzero((i >= 0) & (i < pairs.shape[1]))
                pairs[ok, i[ok]] = look(rows[ok], bounds[ok, i[ok]], bounds[ok, i[ok] + 2])[1]

    def _viterbi(self, words: list[str]) -> Iterator[tuple[int, bytes]]:
        """Unigram: the pieces with the largest sum of scores."""
        codes = _codes(words)
        n, length = codes.shape
        best = np.full((n, length + 1), _NONE)
        best[:, 0] = 0
        back, piece = np.zeros((n, length + 1), np.int32), np.full((n, length + 1), -1, np.int32)
        for end in range(1, length + 1):
            hashes, power = np.zeros(n, np.uint64), np.ones(1, np.uint64)
            for begin in range(end - 1, max(-1, end - 1 - self.longest), -1):
                hashes = hashes + codes[:, begin] * power
                power = power * _BASE
                ids, scores = self.probe(hashes)
                if begin == end - 1:
                    scores = np.where(ids < 0, self.unknown_score, scores)
                total = best[:, begin] + scores
                better = total > best[:, end]
                best[better, end] = total[better]
                back[better, end], piece[better, end] = begin, ids[better]
        for i, word in enumerate(words):
            ids, edges, end = [], [], length
            while end:
                ids.append(piece[i, end])
                end = int(back[i, end])
                edges.append(end)
            yield i, self._tokens([word], np.array([edges[::-1]]), np.array([ids[::-1]]))[0]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        by_length: dict[int, list[str]] = {}
        for word in words.difference(self.known):
            by_length.setdefault(len(word), []).append(word)
        for length, same in by_length.items():
            if length > LONG_WORD:
                for word in same:
                    text = word[self.prefix :].replace(SPACE, " ")  # the library adds the prefix itself
                    self.known[word] = np.array(self.library.encode(text), np.int32).tobytes()
                continue
            step = max(1, BATCH_CHARS // length)
            for i in range(0, len(same), step):
                part = same[i : i + step]
                for row, ids in (self._merge if self.kind == BPE else self._viterbi)(part):
                    self.known[part[row]] = ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each whole text."""
        marked = [(SPACE if self.prefix and t else "") + t.replace(" ", SPACE) for t in texts]
        words = [_WORD.findall(t) for t in marked]
        self._learn({w for ws in words for w in ws})
        return [np.frombuffer(b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in words]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no UTF-8 become replacement characters."""
        data = b"".join(map(self.spelling.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return data[1:] if self.prefix and data[:1] == " " else data

    @property
    def spelling(self) -> list[bytes]:
        """Bytes that each id stands for."""
        if not hasattr(self, "_spelling"):
            text = (p.replace(SPACE, " ").encode() for p in self.pieces)
            self._spelling = [
                self.bytes.get(i, b"" if self.library.is_control(i) else t) for i, t in enumerate(text)
            ]
            self._spelling[self.unknown] = " ⁇ ".encode()
        return self._spelling


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    """One model per Python worker: its later tasks find the words of earlier ones."""
    return PieceModel(path)


def _codes(words: list[str]) -> np.ndarray:
    """Character codes of equally long words, one row each (1 is added, so that none is 0)."""
    data = "".join(words).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(data, "<u4").reshape(len(words), -1).astype(np.uint64) + np.uint64(1)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids, n_tokens and lossless (decoding the ids gives the text) of every whole text.

    Null texts are empty and have no ids.  Every input row gives one row.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)
        for batch in (b.slice(i, 256) for b in batches for i in range(0, b.num_rows, 256)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = model.encode(texts)
            same = [model.decode(i) == t for i, t in zip(ids, texts)]
            sizes = np.array([len(i) for i in ids], np.int32)
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), lists, pa.array(sizes), pa.array(same)], ["doc_id", "ids", "n_tokens", "lossless"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        encode, f"doc_id {kind}, ids array<int>, n_tokens int, lossless boolean"
    )
