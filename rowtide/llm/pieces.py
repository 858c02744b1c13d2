"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

One pass over the text finds every piece of the vocabulary that ends at each position
(the automaton's output links) and keeps the best-scoring way to reach that position.
Characters that no piece covers become byte pieces, so decoding gives back exactly the
text that was encoded.
"""

from __future__ import annotations

import math
import os
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import sentencepiece_model_pb2 as model_format

from rowtide.llm.common import carrying_extra_columns, kept_in_worker, map_in_arrow, read_table

SPACE = "▁"
NORMAL, BYTE = 1, 6
UNIGRAM = 1

# A chunk is a run of spaces with the text up to the next space.  A literal U+2581 stands
# alone: in pieces it means a space, so as itself it is written in bytes.
CHUNK = re.compile(f"{SPACE}| *[^ {SPACE}]+| +")

# File of the vocabulary in the tokenizer folder.
MODEL_FILE = "piece_bpe_32k.model"


@dataclass
class Vocabulary:
    """Pieces by id with their scores; byte pieces by byte value."""

    pieces: list[str]
    scores: dict[int, float]
    bytes_: list[int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file that has byte pieces and leaves texts as they are.

    Unigram models bring log-probabilities.  The scores of merge-based models are only
    ranks, so a piece's log-probability is taken to fall with the logarithm of its rank.
    """
    model = model_format.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
        raise ValueError(f"{path} changes texts before it encodes them; decoding could not restore them")
    pieces = [p.piece for p in model.pieces]
    normal = [i for i, p in enumerate(model.pieces) if p.type == NORMAL]
    if model.trainer_spec.model_type == UNIGRAM:
        scores = {i: model.pieces[i].score for i in normal}
    else:
        ranked = sorted(normal, key=lambda i: (-model.pieces[i].score, i))
        whole = math.log(sum(1 / (rank + 2) for rank in range(len(ranked))))
        scores = {i: -math.log(rank + 2) - whole for rank, i in enumerate(ranked)}
    of_byte = [i for i, p in enumerate(model.pieces) if p.type == BYTE]
    if len(of_byte) != 256:
        raise ValueError(f"{path} has no piece for every byte")
    return Vocabulary(pieces, scores, of_byte)


class Automaton:
    """Aho-Corasick automaton whose states list every piece that ends there.

    ``ends[state]`` holds ``(length, score, id)`` of the longest such piece first, then of
    those found along the output links.
    """

    def __init__(self, pieces: list[tuple[str, float, int]]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[tuple] = [()]
        for text, score, piece in pieces:
            state = 0
            for char in text:
                if char not in self.children[state]:
                    self.children[state][char] = len(self.children)
                    self.children.append({})
                    self.ends.append(())
                state = self.children[state][char]
            self.ends[state] = ((len(text), score, piece),)
        self.fallback = [0] * len(self.children)
        waiting = deque(self.children[0].values())
        while waiting:
            state = waiting.popleft()
            for char, child in self.children[state].items():
                self.fallback[child] = self.next(self.fallback[state], char)
                self.ends[child] += self.ends[self.fallback[child]]
                waiting.append(child)

    def next(self, state: int, char: str) -> int:
        while char not in self.children[state]:
            if not state:
                return 0
            state = self.fallback[state]
        return self.children[state][char]


class PieceCodec(dict):
    """Encodes and decodes texts with one vocabulary.

    If no piece has a space after other characters, the best path always passes between
    chunks.  Then chunks are encoded on their own, and as a mapping from chunk to ids this
    object remembers the frequent ones: at most twice ``limit``.
    """

    def __init__(self, vocabulary: Vocabulary, limit: int = 200_000):
        super().__init__()
        self.vocabulary, self.limit = vocabulary, limit
        self.earlier: dict[str, tuple[int, ...]] = {}
        self.automaton = Automaton([(vocabulary.pieces[i], score, i) for i, score in vocabulary.scores.items()])
        self.lengths = [len(p) for p in vocabulary.pieces]
        self.covered = {vocabulary.pieces[i] for i in vocabulary.scores if self.lengths[i] == 1}
        self.unknown = min(vocabulary.scores.values()) - 10
        by_chunk = not any(SPACE in vocabulary.pieces[i].lstrip(SPACE) for i in vocabulary.scores)
        self.parts = CHUNK if by_chunk else re.compile(f"{SPACE}|[^{SPACE}]+")
        self.raw = [p.replace(SPACE, " ").encode("utf-8") for p in vocabulary.pieces]
        for value, i in enumerate(vocabulary.bytes_):
            self.raw[i] = bytes((value,))

    def best_path(self, text: str) -> tuple[int, ...]:
        """Ids of the best-scoring pieces of ``text``, in which spaces are marked.

        A character that is no piece itself may also be passed in bytes, at a score below
        that of every piece.
        """
        size = len(text)
        # Indexed by a path's last character; the last entry, also reached as -1, is the start.
        best = [-math.inf] * size + [0.0]
        piece_to = [-1] * size
        children, ends, covered, state = self.automaton.children, self.automaton.ends, self.covered, 0
        for last, char in enumerate(text):
            state = children[state].get(char) or self.automaton.next(state, char)
            top, chosen = -math.inf, -1
            for length, score, piece in ends[state]:
                total = best[last - length] + score
                if total > top:
                    top, chosen = total, piece
            if char not in covered and best[last - 1] + self.unknown > top:
                top, chosen = best[last - 1] + self.unknown, -1
            best[last], piece_to[last] = top, chosen
        found = []
        last = size - 1
        while last >= 0:
            piece = piece_to[last]
            if piece < 0:
                found.extend(self.vocabulary.bytes_[b] for b in reversed(text[last].encode("utf-8")))
                last -= 1
            else:
                found.append(piece)
                last -= self.lengths[piece]
        found.reverse()
        return tuple(found)

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        ids = self.earlier.get(chunk)
        if ids is None:
            if chunk == SPACE:
                ids = tuple(self.vocabulary.bytes_[b] for b in chunk.encode("utf-8"))
            else:
                ids = self.best_path(chunk.replace(" ", SPACE))
        if len(chunk) <= 64:
            if len(self) >= self.limit:
                self.earlier = dict(self)
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of ``text``; like the format asks, a space is put before it."""
        if not text:
            return np.zeros(0, np.int32)
        chunks = self.parts.findall(" " + text)
        return np.fromiter(chain.from_iterable(map(self.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``encode`` turned into ``ids``."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``decoded`` to every document.

    ``decoded`` is the text rebuilt from the ids alone.  A null text gives nulls and 0
    pieces, an empty one no pieces.  Existing columns of these names are replaced.
    """
    docs = docs.drop("piece_ids", "n_pieces", "decoded")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = ("pieces", tuple(vocabulary.pieces), tuple(vocabulary.scores.items()), tuple(vocabulary.bytes_))
        codec = kept_in_worker(key, lambda: PieceCodec(vocabulary))
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                ids = [None if t is None else codec.encode(t) for t in batch.column(at).to_pylist()]
                sizes = np.array([0 if i is None else len(i) for i in ids], np.int32)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                flat = np.concatenate([i for i in ids if i is not None] or [np.zeros(0, np.int32)])
                lists = pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(flat, pa.int32()), mask=pa.array([i is None for i in ids])
                )
                decoded = pa.array([None if i is None else codec.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists, pa.array(sizes), decoded],
                    names=[*batch.schema.names, "piece_ids", "n_pieces", "decoded"],
                )

    schema = StructType(docs.schema.fields[:])
    schema = schema.add("piece_ids", ArrayType(IntegerType())).add("n_pieces", "integer").add("decoded", "string")
    return map_in_arrow(docs, run, schema)


def _folder_vocabulary() -> Vocabulary:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, _folder_vocabulary()).drop("text")


@carrying_extra_columns
def tokenize_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their piece ids in place of the text.

    Ids follow the best-scoring path.  For a merge-based model they can differ from what its own
    tokenizer gives, so a model must not be trained on both.
    """
    return encode_documents(docs, _folder_vocabulary()).drop("text", "decoded")
