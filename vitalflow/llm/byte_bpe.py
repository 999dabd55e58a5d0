"""Byte-level BPE encoding and decoding, equal to merging pair by pair but in linear time.

Each piece of the split pattern is encoded on its own.  An Aho-Corasick automaton
over the vocabulary (bytes mapped to Latin-1 characters) gives the longest token
that starts at every byte.  Tokens are then taken greedily, longest first; a token
may follow another only if merging the two alone leaves exactly those two, which is
looked up in a memo of token pairs.  Where no token fits, the last one is taken back
and its position is marked, so every position fails at most once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm.staging import read_table
from vitalflow.llm.textarrays import slices

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same split for texts of Latin letters only, where the standard matcher does it in half the time.
LETTERS, NUMBERS = "A-Za-z\u00aa\u00b5\u00ba\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f", "0-9\u00b2\u00b3\u00b9\u00bc-\u00be"
LATIN_PATTERN = (f" ?[{LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[{NUMBERS}]+| ?[^\\s{LETTERS}{NUMBERS}]+"
                 r"|\s+(?!\S)|\s+")
NOT_LATIN = re.compile("[^\x00-\x1b\x20-\u024f]")
MEMO_ENTRIES = 500_000
MEMO_PIECE = 64  # longer pieces are not remembered


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a `.tiktoken` vocabulary file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class Vocabulary:
    """Tokens, how each was merged, and the longest shorter token that starts it."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values()) + 1
        self.ranks, self.reach = ranks, max(map(len, ranks))
        self.tokens = [b""] * size
        self.halves = [(-1, -1)] * size
        self.shorter = [-1] * size
        for token, rank in ranks.items():
            self.tokens[rank] = token
            if len(token) > 1:
                parts = self.merge(token, rank)
                if len(parts) == 2:
                    self.halves[rank] = (ranks[parts[0]], ranks[parts[1]])
        self.joined = {pair: rank for rank, pair in enumerate(self.halves) if pair[0] >= 0}
        #: Tokens that merging can produce; others only stand for a piece that equals them.
        self.made = [len(t) == 1 or pair[0] >= 0 for t, pair in zip(self.tokens, self.halves)]
        for token, rank in ranks.items():
            starts = (ranks.get(token[:n], -1) for n in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((r for r in starts if r >= 0 and self.made[r]), -1)

    def merge(self, piece: bytes, below: int = 1 << 60) -> list[bytes]:
        """Plain BPE: join the neighbours of lowest rank while that is under `below`."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below or rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts


class PieceMemo(dict):
    """Packed token ids of pieces seen before."""

    def __init__(self, encode_piece):
        super().__init__()
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= MEMO_PIECE:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts with one vocabulary, remembering pieces and token pairs."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick
        import regex

        self.vocabulary, self.tokens = vocabulary, vocabulary.tokens
        self.pieces, self.latin_pieces = regex.compile(SPLIT_PATTERN), re.compile(LATIN_PATTERN)
        self.automaton = ahocorasick.Automaton()
        for token, rank in vocabulary.ranks.items():
            if vocabulary.made[rank]:
                self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known = PieceMemo(self.encode_piece)

    def fits(self, last: int, token: int) -> bool:
        """Does merging the bytes of both tokens leave exactly these two?"""
        found = self.compatible.get((last, token))
        if found is None:
            if len(self.compatible) >= MEMO_ENTRIES:
                self.compatible.clear()
            found = self.compatible[last, token] = self._stay_apart(last, token)
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges of both tokens, latest first; none of the states on the way
        may offer a merge across the border that would have come before the next one."""
        joined, halves = self.vocabulary.joined, self.vocabulary.halves
        next_merge, next_is_left = 1 << 60, False
        while True:
            across = joined.get((left, right), 1 << 60)
            # At equal rank the leftmost merge comes first.
            if across < next_merge or across == next_merge and across < 1 << 60 and not next_is_left:
                return False
            a, b = halves[left], halves[right]
            if a[0] < 0 and b[0] < 0:
                return True
            if b[0] < 0 or a[0] >= 0 and left > right:
                next_merge, next_is_left, left = left, True, a[1]
            else:
                next_merge, next_is_left, right = right, False, b[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.vocabulary.ranks.get(piece)
        if whole is not None:
            return [whole]
        tokens, shorter = self.tokens, self.vocabulary.shorter
        characters, longest, fits = piece.decode("latin-1"), self.automaton.iter_long, self.compatible.get
        size, reach = len(piece), self.vocabulary.reach
        dead = bytearray(size + 1)
        out: list[int] = []
        at, last, token = 0, -1, next(longest(characters[:reach]))[1]
        while at < size:
            while token >= 0:
                end = at + len(tokens[token])
                if not dead[end]:
                    fit = last < 0 or fits((last, token))
                    if fit or fit is None and self.fits(last, token):
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at, last = end, token
                if at < size:
                    token = next(longest(characters[at:at + reach]))[1]
            else:
                dead[at] = 1
                out.pop()
                at -= len(tokens[last])
                token, last = shorter[last], out[-1] if out else -1
        return out

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        pieces = self.pieces if NOT_LATIN.search(text) else self.latin_pieces
        return b"".join(map(self.known.__getitem__, pieces.findall(text)))


def _by_row(batches: Iterator[pa.RecordBatch], column: str, name: str, make) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).field(column)
        for first, end, _, _ in slices(values, 4 << 20):
            made = [make(v) for v in values[first:end].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], pa.array(made, pa.binary())], ["row", name])


def _apply(df: DataFrame, column: str, name: str, shared: dict, prepare) -> DataFrame:
    """(row, name): each row whole, and what the function made by `prepare` gives for one of its columns.

    A Python worker keeps the broadcast dict, and with it the prepared function, between tasks.
    """
    held = df.sparkSession.sparkContext.broadcast(shared)
    rows = df.select(F.struct("*").alias("row"))

    def run(batches):
        state = held.value
        if "prepared" not in state:
            state["prepared"] = prepare(state)
        call = state["prepared"]
        yield from _by_row(batches, column, name, lambda v: call(v) if v else b"")

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, {name} binary")


def _encoding(state: dict):
    vocabulary = Vocabulary.__new__(Vocabulary)
    vocabulary.__dict__.update(state)
    return Encoder(vocabulary).encode


def _decoding(state: dict):
    token = state["tokens"].__getitem__
    return lambda ids: b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """(row, ids): each row whole with the token ids of its text, packed as little-endian uint32.

    A null or empty text has no ids.
    """
    return _apply(df, text, "ids", dict(vocabulary.__dict__), _encoding)


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """(row, decoded): each row whole with the bytes that its ids stand for."""
    return _apply(df, ids, "decoded", {"tokens": vocabulary.tokens}, _decoding)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the packed ids and of the decoded bytes."""
    encoded = encode(docs.select("doc_id", "text"), vocabulary).select("row.doc_id", "ids")
    return decode(encoded, vocabulary).select(
        "row.doc_id", (F.octet_length("row.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("row.ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_corpus(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document; `vocabulary` defaults to a file in TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read_table(spark, data_dir, "documents"), Vocabulary(read_ranks(path)))
