"""Byte-level BPE token ids by dynamic programming over byte prefixes.

For every prefix of a piece of text, one token can end its encoding, and it is
stored. Of all tokens that end at the next byte, the one that may follow the
token stored before it is taken. So appended text goes on from the stored
prefixes, and after an edit only the bytes near it are encoded anew.

Texts are first cut into pieces by the tokenizer's split pattern; tokens never
cross a cut. Pieces repeat, so each task remembers the ids of short ones.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.sources.tables import read_collection

#: Where texts are cut before their bytes are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters behind a piece that the pattern looks at to end it.
LOOKAHEAD = 2
#: Pieces, and pairs of tokens, that a task remembers.
REMEMBERED = 500_000
#: Longest piece worth remembering, in characters.
REMEMBERED_LENGTH = 32


class ByteEncoder:
    """Token ids of pieces, given the rank of every token's bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.packed = {rank: rank.to_bytes(4, "little") for rank in self.tokens}
        self.longest, self.never = max(map(len, ranks)), max(self.tokens) + 1
        self.spelled = np.frombuffer(b"".join(self.tokens.values()), np.uint8)
        self.lengths, self.starts = np.zeros((2, self.never), np.int64)
        self.lengths[list(self.tokens)] = sizes = np.array([len(t) for t in self.tokens.values()])
        self.starts[list(self.tokens)] = np.cumsum(sizes) - sizes
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.halves = lru_cache(None)(self._halves)
        self.may_follow = lru_cache(REMEMBERED)(self._may_follow)
        self.pieces = _Pieces(self)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes of all tokens in turn; numbers that name no token have none."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[tokens] - ends + lengths, lengths)
        return self.spelled[places + np.arange(len(places))].tobytes()

    def extend(self, last: list[int], piece: bytes, end: int | None = None) -> None:
        """Continue ``last``, the token that ends each prefix of ``piece``, up to ``end`` bytes."""
        done, may_follow = len(last), self.may_follow
        begin = max(0, done + 1 - self.longest)
        for at, (token, length) in self.endings.iter(piece[begin:end].decode("latin-1")):
            if at + begin == done:  # else a longer token was found to end here, or the byte was known
                before = done - length
                if may_follow(last[before], token) if before >= 0 else self.halves(token) is not None:
                    last.append(token)
                    done += 1

    def ids(self, piece: bytes, last: list[int]) -> bytes:
        """The ids of a whole piece, read backwards from its last byte."""
        if piece in self.ranks:
            return self.packed[self.ranks[piece]]
        found, at = [], len(piece)
        while at:
            token = last[at - 1]
            found.append(self.packed[token])
            at -= len(self.tokens[token])
        return b"".join(reversed(found))

    def _halves(self, token: int) -> tuple[int, int] | tuple[()] | None:
        """The two tokens whose merge makes ``token``: none for a single byte,
        ``None`` if merging its bytes never gives the token."""
        parts = [bytes([b]) for b in self.tokens[token]]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= token:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return tuple(self.ranks[p] for p in parts) if len(parts) == 2 else ()

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves these two.

        Goes back in time from the finished tokens. At each moment two parts
        touch at the border; they must not merge before one of them grows.
        """
        if self.halves(left) is None or self.halves(right) is None:
            return False
        left_grows = right_grows = self.never
        while True:
            merged = self.ranks.get(self.tokens[left] + self.tokens[right])
            # Of equal merges the one further left comes first.
            if merged is not None and merged < left_grows and merged <= right_grows:
                return False
            left_parts, right_parts = self.halves(left), self.halves(right)
            if right_parts and (not left_parts or right >= left):
                right_grows, right = right, right_parts[0]
            elif left_parts:
                left_grows, left = left, left_parts[1]
            else:
                return True


class _Pieces(dict):
    """Ids by piece; a full memory is emptied."""

    def __init__(self, encoder: ByteEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> bytes:
        data, last = piece.encode(), []
        if data not in self.encoder.ranks:
            self.encoder.extend(last, data)
        ids = self.encoder.ids(data, last)
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class EncodedText:
    """A text whose ids follow its edits; only what an edit touches is encoded anew."""

    def __init__(self, encoder: ByteEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.pieces: list[tuple[bytes, list[int]]] = []
        self.replace(0, 0, text)

    def append(self, text: str) -> None:
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, text: str) -> None:
        """Put ``text`` in place of the characters from ``start`` to ``end``."""
        self.text = self.text[:start] + text + self.text[end:]
        shift, changed = len(text) - (end - start), start + len(text)
        # A piece stays if all that decided its end lies before the edit.
        first = max(0, bisect_left(self.starts, start - LOOKAHEAD + 1) - 1)
        begin = self.starts[first] if self.starts else 0
        starts, pieces, kept = [], [], len(self.starts)
        for match in self.encoder.pattern.finditer(self.text, begin):
            at = match.start()
            if at >= changed:
                same = bisect_left(self.starts, at - shift)
                if same < len(self.starts) and self.starts[same] == at - shift:
                    kept = same
                    break
            old = self.pieces[min(first + len(pieces), len(self.pieces) - 1)] if self.pieces else (b"", [])
            starts.append(at)
            pieces.append(self._encoded(match.group().encode(), *old))
        self.starts[first:] = starts + [s + shift for s in self.starts[kept:]]
        self.pieces[first:] = pieces + self.pieces[kept:]

    def ids(self) -> bytes:
        return b"".join(self.encoder.ids(*piece) for piece in self.pieces)

    def _encoded(self, piece: bytes, old: bytes, old_last: list[int]) -> tuple[bytes, list[int]]:
        """The prefixes' tokens of ``piece``, taken from ``old`` before and behind their difference."""
        head = len(os.path.commonprefix((piece, old)))
        tail = len(os.path.commonprefix((piece[:head - 1 if head else None:-1], old[:head - 1 if head else None:-1])))
        last, step = old_last[:head], self.encoder.longest
        while len(last) < len(piece):
            self.encoder.extend(last, piece, len(last) + step)
            same = len(last) + len(old) - len(piece)
            if len(last) - step >= len(piece) - tail and last[-step:] == old_last[same - step:same]:
                last += old_last[same:]
        return piece, last


@lru_cache(2)
def load_encoder(path: str, pattern: str = PATTERN) -> ByteEncoder:
    """The encoder of a rank file: a line per token, its bytes in base 64 and its rank."""
    with open(path, "rb") as lines:
        return ByteEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)


def encode_texts(texts: DataFrame, path: str, column: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Add ``ids``: the token ids of ``column`` as little-endian unsigned 32-bit
    numbers, the layout of a token file.

    Strings that name special tokens are ordinary text. A null or empty text has
    no ids (empty, not null). Texts are encoded whole, however long. Repeated
    rows are encoded each, an existing column ``ids`` is replaced, all others
    stay, and an empty table gives no rows.
    """
    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([load_encoder(path, pattern).encode(text or "") for text in batch], dtype=object)

    return texts.withColumn("ids", encoded(F.col(column).cast("string")))


def decode_texts(encoded: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``: the bytes of the tokens in ``ids``. They are UTF-8 if the
    ids are those of a whole text. Null ids decode to no bytes."""
    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([load_encoder(path).decode(ids or b"") for ids in batch], dtype=object)

    return encoded.withColumn("decoded", decoded("ids"))


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_collection(spark, root, "documents").select("doc_id", "text")
    return decode_texts(encode_texts(docs, path), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
