"""Packing of tokenized documents into training windows of several lengths.

Documents are routed to the smallest context tier that holds them (256, 512,
1,024 or 2,048 tokens by default). Each tier packs its own windows. The gap
behind a document is filled from shorter tiers: first with whole documents, the
longest that fits, and at last with the head of a document that is cut there.
Every window is therefore full, except the last one of each task. Windows of
one tier form step groups of equal token count, so every training step sees one
shape and the same number of tokens.

Each task packs the documents it reads, so nothing is shuffled. A task holds
the token ids of one Arrow batch and less than one window carried over.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.sources.tables import read_collection

#: Context sizes in tokens, each a power of two.
TIERS = (256, 512, 1024, 2048)
#: Tokens in one step group.
STEP_TOKENS = 32 * 2048
#: Token that ends every document.
END_ID = 1
#: Words, and parts of words, whose ids a task remembers; a full memory is emptied.
REMEMBERED = 600_000

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, window int, step_group long, ids binary")


#: Words of Latin-1 letters, digits and punctuation but for apostrophes, which can begin a suffix.
_PLAIN = re.compile(r"[!-&(-~À-ÖØ-öø-ÿ]+")
#: Where the tokenizer splits such a word once it is in lower case.
_PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class _Remembered(dict):
    """Results of ``find`` by argument."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[key] = self.find(key)
        return found


class WordTokenizer:
    """Token ids of texts, word by word.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its words in turn, and words repeat. Plain words go
    straight to the vocabulary's merges; all others take the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {c: spelled.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.parts = _Remembered(self._merged)
        self.words = _Remembered(self._encoded)

    def __call__(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" "))), "<u4")

    def _encoded(self, word: str) -> bytes:
        if _PLAIN.fullmatch(word) and "<|" not in word:  # which can begin a special token
            return b"".join(map(self.parts.__getitem__, _PARTS.findall(word.lower())))
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, part: str) -> bytes:
        return b"".join(t.id.to_bytes(4, "little") for t in self.merges.tokenize(part.translate(self.spelling)))


class WindowPacker:
    """Packs pieces ``(doc_id, start, doc_tokens, ids)`` into full windows."""

    def __init__(self, tiers: tuple[int, ...], emit: Callable[[int, list], None]):
        self.tiers, self.emit = tiers, emit
        self.waiting: list[list] = [[] for _ in range(tiers[-1])]
        self.lengths = 0  # bit n is set while a piece of n tokens waits

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Longest windows take whole stretches of the document; the rest waits."""
        window = self.tiers[-1]
        whole = len(ids) // window * window
        for start in range(0, whole, window):
            self.emit(window, [(doc_id, start, len(ids), ids[start:start + window])])
        if whole < len(ids):
            self._wait((doc_id, whole, len(ids), ids[whole:]))

    def pack(self, last: bool) -> None:
        """Pack what waits, longest tier first. Without ``last``, an unfinished
        window goes back to wait for more documents."""
        for shorter, window in reversed(list(zip((0, *self.tiers), self.tiers))):
            while (longest := self._longest(window)) > shorter:
                pieces, gap = [self._take(longest)], window - longest
                while gap and self.lengths:
                    fitting = self._longest(gap)
                    pieces.append(self._take(fitting) if fitting else self._cut(gap))
                    gap -= len(pieces[-1][3])
                if gap and not last:
                    for piece in pieces:
                        self._wait(piece)
                    return
                self.emit(window, pieces)

    def _longest(self, limit: int) -> int:
        return (self.lengths & ((2 << limit) - 1)).bit_length() - 1 if self.lengths & ((2 << limit) - 1) else 0

    def _wait(self, piece: tuple) -> None:
        self.waiting[len(piece[3])].append(piece)
        self.lengths |= 1 << len(piece[3])

    def _take(self, length: int) -> tuple:
        piece = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths ^= 1 << length
        return piece

    def _cut(self, length: int) -> tuple:
        """The head of the shortest waiting piece; its rest waits on."""
        doc_id, start, total, ids = self._take((self.lengths & -self.lengths).bit_length() - 1)
        self._wait((doc_id, start + length, total, ids[length:]))
        return doc_id, start, total, ids[:length]


def pack_documents(docs: DataFrame, tokenizer_path: str, tiers: tuple[int, ...] = TIERS,
                   step_tokens: int = STEP_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into windows; one row per piece.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, the layout of a token file. ``start`` counts the document's ids
    before the piece, ``offset`` the window's. ``window`` is the tier and
    ``step_group`` the training step. A null or empty text is one end token.
    Repeated rows are packed as often as they occur; other columns are ignored;
    an empty table gives no rows.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        windows = dict.fromkeys(tiers, 0)

        def emit(window: int, pieces: list) -> None:
            group = windows[window] * window // step_tokens * len(tiers) + tiers.index(window)
            sequence, offset = task + sum(windows.values()), 0
            windows[window] += 1
            for doc_id, start, total, ids in pieces:
                rows.append((doc_id, start, len(ids), total, sequence, offset, window, task + group, ids.tobytes()))
                offset += len(ids)

        def packed() -> Iterator[pa.RecordBatch]:
            for at in range(0, len(rows), 20_000):
                columns = zip(*rows[at:at + 20_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)
            rows.clear()

        names = [c.split()[0] for c in PIECES.split(", ")]
        kinds = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[c.split()[1]] for c in PIECES.split(", ")]
        tokenize, packer = WordTokenizer(tokenizer_path), WindowPacker(tiers, emit)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, np.append(tokenize(text.as_py() or ""), np.uint32(end_id)))
            packer.pack(last=False)
            yield from packed()
        packer.pack(last=True)
        yield from packed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of ``documents`` lies after packing, with a checksum
    of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_collection(spark, root, "documents"), path) \
        .withColumn("ids_crc32", F.crc32("ids")).drop("ids")
