"""Language identification of mixed-language text, word by word.

A word's script narrows the languages it can belong to. Each of these gets a
score from the word's letter trigrams, and a Viterbi search over the words of
the text, which pays a penalty for every switch of language, labels spans.
A text's language is the one that holds most of its letters.

Text in none of the learned languages gets the nearest one's label. What tells
it apart is the order of its letters: a language explains its own words better
than the frequencies of single letters do, and other words worse. Only letters
of passages that fit count for the score.

The trigram counts come from labelled documents. They fill a table of fixed
size, summed by Spark over all of them.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from docframe.sources.tables import read_collection

#: Letters of text handled together; one longer text is handled alone.
CHUNK_CHARS = 1 << 20
#: Slots of the trigram table per language, as a power of two.
SLOT_BITS = 16
#: What a switch of language costs, in units of log likelihood.
SWITCH_PENALTY = 20.0
#: A language can use a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: Share of the pooled trigram frequencies that is mixed into each language's own.
POOLED_SHARE = 0.05
#: Slots of the table of single letters.
LETTER_SLOTS = 1 << 12
#: Words judged together on whether they fit their language.
PASSAGE_WORDS = 16
#: Where the letters and the scripts begin in a language's counts, after the trigrams.
LETTERS_AT = 1 << SLOT_BITS
SCRIPTS_AT = LETTERS_AT + LETTER_SLOTS

#: First and last code points of the scripts that are told apart.
SCRIPTS = {
    "latin": ((0x41, 0x24F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)),
    "armenian": ((0x530, 0x58F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "devanagari": ((0x900, 0x97F), (0xA8E0, 0xA8FF)),
    "bengali": ((0x980, 0x9FF),),
    "gurmukhi": ((0xA00, 0xA7F),),
    "gujarati": ((0xA80, 0xAFF),),
    "tamil": ((0xB80, 0xBFF),),
    "telugu": ((0xC00, 0xC7F),),
    "kannada": ((0xC80, 0xCFF),),
    "malayalam": ((0xD00, 0xD7F),),
    "thai": ((0xE00, 0xE7F),),
    "georgian": ((0x10A0, 0x10FF), (0x1C90, 0x1CBF)),
    "ethiopic": ((0x1200, 0x139F),),
    "hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "kana": ((0x3040, 0x30FF), (0x31F0, 0x31FF)),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}


@cache
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per code point: 1 for letters and 2 for marks inside words, the lower case, the script."""
    kind, lower, script = np.zeros(0x110000, np.uint8), np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LM":
            kind[code] = 1 if group == "L" else 2
            if len(small := chr(code).lower()) == 1:
                lower[code] = ord(small)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first:last + 1] = number
    return kind, lower, script


@dataclass
class Words:
    """The words of several texts: where they start and end among all letters'
    positions, the text each belongs to, its script, its trigrams' slots, and
    the slots of all characters, where all outside words count as one.
    Words in ``codes`` touch a digit."""
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray
    slots: np.ndarray
    singles: np.ndarray
    codes: np.ndarray
    origin: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None]) -> Words:
        joined = " " + "".join(f"{t} " if t else " " for t in texts)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        kind, lower, script = _letters()
        inside = kind[codes] > 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        digit = (codes >= 48) & (codes <= 57)
        folded = np.where(inside, lower[codes], 32).astype(np.uint64)
        grams = (folded[:-2] * np.uint64(0x9E3779B1) + folded[1:-1]) * np.uint64(0x85EBCA77C2B2AE63) + folded[2:]
        slots = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        origin = np.cumsum([1, *(len(t or "") + 1 for t in texts)])
        letters = np.concatenate(([0], np.cumsum(kind[codes] == 1)))
        return cls(starts, ends, np.searchsorted(origin, starts, "right") - 1, letters[ends] - letters[starts],
                   script[codes[starts]], slots, (folded % np.uint64(LETTER_SLOTS)).astype(np.int64),
                   digit[starts - 1] | digit[ends], origin)


def _chunks(texts: pa.Array) -> Iterator[list[str | None]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1] or "")
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@dataclass
class LanguageModel:
    """Log frequencies of trigrams per language, which languages use a script,
    and which scripts any of them uses. ``gains`` has each trigram's count over
    the language's total and ``novel`` the share left for unseen ones;
    ``rarity`` is one over each single letter's frequency in all languages."""
    languages: list[str]
    weights: np.ndarray
    allowed: np.ndarray
    used: np.ndarray
    gains: np.ndarray
    novel: np.ndarray
    rarity: np.ndarray

    @classmethod
    def train(cls, labelled: DataFrame) -> LanguageModel:
        """Learn from ``text`` and ``lang``; rows without either are passed over."""
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: dict[str, np.ndarray] = {}
            for batch in batches:
                langs = batch.column(0).to_pylist()
                for texts in _chunks(batch.column(1)):
                    of, langs = np.array(langs[:len(texts)]), langs[len(texts):]
                    words = Words.of(texts)
                    sizes = words.ends - words.starts
                    lang_of_letter = np.repeat(of[words.text], sizes)
                    at = _positions(words.starts, sizes)
                    slots, singles = words.slots[at - 1], words.singles[at]
                    for lang in set(of.tolist()):
                        table = counts.setdefault(lang, np.zeros(SCRIPTS_AT + len(SCRIPTS) + 1, np.int64))
                        table[:LETTERS_AT] += np.bincount(slots[lang_of_letter == lang], minlength=LETTERS_AT)
                        table[LETTERS_AT:SCRIPTS_AT] += np.bincount(singles[lang_of_letter == lang], minlength=LETTER_SLOTS)
                        mine = of[words.text] == lang
                        table[LETTERS_AT + 32] += mine.sum()  # the gap after each word
                        table[SCRIPTS_AT:] += np.bincount(words.scripts[mine], words.letters[mine], len(SCRIPTS) + 1).astype(np.int64)
            for lang, table in counts.items():
                used = np.flatnonzero(table)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(table[used])],
                                                 ["lang", "slot", "n"])

        rows = labelled.where("lang is not null and text is not null").select(F.col("lang").cast("string"), F.col("text").cast("string")) \
            .mapInArrow(counted, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
        learned = rows.toPandas()  # at most SCRIPTS_AT + len(SCRIPTS) + 1 rows per language
        languages = sorted(learned["lang"].unique())
        counts = np.zeros((len(languages), SCRIPTS_AT + len(SCRIPTS) + 1))
        counts[np.searchsorted(languages, learned["lang"]), learned["slot"]] = learned["n"]
        grams, singles, scripts = np.split(counts, [LETTERS_AT, SCRIPTS_AT], axis=1)
        own = grams / np.maximum(grams.sum(axis=1, keepdims=True), 1)
        pooled = own.mean(axis=0) + 1e-7 if languages else 0
        allowed = (scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True)).T
        used = allowed.any(axis=1)
        allowed |= ~allowed.any(axis=1, keepdims=True)  # a script that no language uses excludes none
        # The more a language repeats its trigrams, the less likely are new ones.
        kinds = (grams > 0).sum(axis=1)
        seen = np.maximum(grams.sum(axis=1) + kinds, 1)
        letters = (singles / np.maximum(singles.sum(axis=1, keepdims=True), 1)).sum(axis=0) / max(len(languages), 1)
        return cls([str(x) for x in languages], np.log((1 - POOLED_SHARE) * own + POOLED_SHARE * pooled).T.astype(np.float32), allowed,
                   used, np.ascontiguousarray((grams / seen[:, None]).T, np.float32), (kinds / seen).astype(np.float32), (1 / (letters + 1e-5)).astype(np.float32))

    def fits(self, words: Words, labels: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether each word's passage fits the language it is labelled with."""
        sizes = words.ends - words.starts
        at, of = _positions(words.starts, sizes) - 1, np.repeat(labels, sizes)
        rarity = self.rarity[words.singles]
        rarity = rarity[:-2] * rarity[1:-1] * rarity[2:]
        gain = np.log(self.gains.ravel()[words.slots[at] * len(self.languages) + of] * rarity[at] + self.novel[of])
        per_word = np.where(words.codes, 0, np.add.reduceat(gain, np.cumsum(sizes) - sizes))  # keys and numbers are in no language
        order = np.arange(len(labels))
        nth = order - np.maximum.accumulate(np.where(first, order, 0))
        used = self.used[words.scripts]
        changes = np.concatenate(([True], (labels[1:] != labels[:-1]) | (used[1:] != used[:-1])))
        begins = np.flatnonzero(first | changes | (nth % PASSAGE_WORDS == 0))
        return np.repeat(np.add.reduceat(per_word, begins) >= 0, np.diff(np.append(begins, len(labels)))) & used

    def spans(self, texts: list[str | None], switch_penalty: float = SWITCH_PENALTY) -> list[list[dict]]:
        """Per text, its spans ``start``, ``end`` (code points), ``lang``, ``letters``
        and ``fitting``, the letters of passages that fit the language."""
        out: list[list[dict]] = [[] for _ in texts]
        words = Words.of(texts)
        if not len(words.starts) or not self.languages:
            return out
        sums = self.weights[words.slots[_positions(words.starts, words.ends - words.starts) - 1]].astype(np.float64)
        scores = np.add.reduceat(sums, np.cumsum(words.ends - words.starts) - (words.ends - words.starts))
        scores[~self.allowed[words.scripts]] -= 1e6
        first = np.concatenate(([True], words.text[1:] != words.text[:-1]))
        labels = best_labels(scores, np.where(first, 0.0, switch_penalty))
        begins = np.flatnonzero(first | np.concatenate(([True], labels[1:] != labels[:-1])))
        letters = np.add.reduceat(words.letters, begins)
        fitting = np.add.reduceat(words.letters * self.fits(words, labels, first), begins)
        ends = words.ends[np.append(begins[1:], len(labels)) - 1]
        for at, end, text, label, n, fit in zip(words.starts[begins], ends, words.text[begins], labels[begins], letters, fitting):
            origin = words.origin[text]
            out[text].append({"start": int(at - origin), "end": int(end - origin), "lang": self.languages[label], "letters": int(n),
                              "fitting": int(fit)})
        return out


def _positions(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the runs that begin at ``starts``, in order."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def best_labels(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Viterbi labels of a sequence: the labels with the largest sum of
    ``scores`` (position, label), less ``penalties`` where the label changes.

    The sequence is cut into rows that advance together. A first pass finds
    the best way through each row between any two labels, which settles the
    labels at the rows' ends; a second pass fills in the rows.
    """
    n, labels = scores.shape
    width = max(1, int(n ** 0.5))
    rows = -(-n // width)
    score = np.zeros((rows * width, labels))
    score[:n] = scores
    score = score.reshape(rows, width, labels)
    cost = np.zeros(rows * width)
    cost[:n] = penalties
    cost = cost.reshape(rows, width)

    through = np.where(np.eye(labels, dtype=bool), 0.0, -np.inf)[None].repeat(rows, axis=0)
    for t in range(width):
        switch = through.max(axis=2, keepdims=True) - cost[:, t, None, None]
        through = np.maximum(through, switch) + score[:, t, None, :]
    total, came = np.zeros(labels), np.zeros((rows, labels), np.int64)
    for r in range(rows):
        ways = total[:, None] + through[r]
        came[r] = ways.argmax(axis=0)
        total = ways.max(axis=0)
    last = np.zeros(rows, np.int64)
    last[-1] = total.argmax()
    for r in range(rows - 1, 0, -1):
        last[r - 1] = came[r, last[r]]

    state = np.full((rows, labels), -np.inf)
    state[np.arange(rows), np.append(came[0, last[0]], last[:-1])] = 0
    back = np.zeros((width, rows, labels), np.int16)
    for t in range(width):
        switch = state.max(axis=1, keepdims=True) - cost[:, t, None]
        back[t] = np.where(state >= switch, np.arange(labels), state.argmax(axis=1)[:, None])
        state = np.maximum(state, switch) + score[:, t]
    found = np.zeros((rows, width), np.int64)
    for t in range(width - 1, -1, -1):
        found[:, t] = last
        last = back[t, np.arange(rows), last]
    return found.reshape(-1)[:n]


def language_of(spark: SparkSession, model: LanguageModel, text: Column, switch_penalty: float = SWITCH_PENALTY) -> Column:
    """A struct of ``lang``, ``score`` and ``spans`` for a text column.

    ``lang`` holds most of the text's letters, the first by name among equals,
    and ``score`` is the share of them that are in it and fit it: near 1 for
    text in that language, near 0 for text in none that was learned. Text without letters, null and empty
    text among it, gives ``und``, 0 and no spans, as does a model without
    languages.
    """
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))])

    @arrow_udf("lang string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def identify(texts: pa.Array) -> pa.Array:
        found = []
        for chunk in _chunks(texts):
            for spans in shared.value.spans(chunk, switch_penalty):
                letters: dict[str, int] = {}
                fitting: dict[str, int] = {}
                for s in spans:
                    letters[s["lang"]] = letters.get(s["lang"], 0) + s.pop("letters")
                    fitting[s["lang"]] = fitting.get(s["lang"], 0) + s.pop("fitting")
                total = sum(letters.values())
                lang = min(letters, key=lambda x: (-letters[x], x)) if total else "und"
                found.append({"lang": lang, "score": fitting[lang] / total if total else 0.0, "spans": spans if total else []})
        return pa.array(found, kind)

    # A filter on the result must not run the function a second time.
    return identify.asNondeterministic()(text.cast("string"))


def held_out() -> Column:
    """Whether a document is kept from training, by its id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learned_from(docs: DataFrame) -> LanguageModel:
    """The model of those documents with a ``lang`` that are not held out."""
    return LanguageModel.train(docs.where(~held_out()).select("text", "lang"))


def with_language(docs: DataFrame, name: str = "language") -> DataFrame:
    """``docs`` with the language struct under ``name``, in place of a column of
    that name, learned from those documents with a ``lang`` that are not held out.

    Repeated rows are judged each; an empty table gives no rows.
    """
    return docs.withColumn(name, language_of(docs.sparkSession, learned_from(docs), F.col("text")))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language and the share of letters that fit it for every document."""
    docs = read_collection(spark, root, "documents").select("doc_id", "text", "lang")
    return with_language(docs).select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                                      F.col("language.score").alias("score"), F.size("language.spans").alias("n_spans"))
