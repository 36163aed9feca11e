"""Personal data in text: exact patterns, and a classifier trained without labels.

E-mail and IP addresses, payment cards and international phone numbers have
forms that can be checked, so their patterns decide alone. Credentials, names
of persons and national phone numbers have not. For these, several labelers
vote on every candidate, by its form, by word lists and by its context.
Expectation-maximisation over the votes of all documents estimates how far each
labeler can be trusted, and with it how likely each candidate is personal data.
A classifier of the candidates' form and surroundings, trained on these
likelihoods, makes the final choice, also where the labelers abstain.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from docframe.llm.given_names import GIVEN_NAMES
from docframe.session import shared_dir
from docframe.sources.tables import read_collection

#: Kinds found by their patterns alone, then kinds found by votes.
EXACT_KINDS = ("email", "ip", "card", "phone")
VOTED_KINDS = ("secret", "person", "local_phone")
KINDS = EXACT_KINDS + VOTED_KINDS
#: Characters before a candidate that count as its context.
CONTEXT_CHARS = 40
#: Hashed features of the classifier.
FEATURES = 4096

_DIGIT = re.compile("[0-9]")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: How issued credentials begin.
KEY_PREFIXES = ("AKIA", "AIza", "eyJ", "ghp_", "glpat-", "pk_", "sk-", "sk_", "xoxb-", "xoxp-")

_CANDIDATES = {
    "secret": re.compile(r"[A-Za-z0-9_+/=-]{20,}+"),
    # Looks ahead only, so that every word of a longer run can begin a name.
    "person": re.compile(r"(?<![\w-])(?=([A-ZÀ-Þ][a-zß-ÿ]+(?:-[A-ZÀ-Þ][a-zß-ÿ]+)? [A-ZÀ-Þ][a-zß-ÿ]+(?:-[A-ZÀ-Þ][a-zß-ÿ]+)?)\b)"),
    "local_phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"),
}
#: Words before a candidate that speak for it, or against it.
_FOR = {
    "secret": re.compile(r"\b(?:api.?key|auth|bearer|credentials?|key|passw(?:or)?d|secret|token)\b"),
    "person": re.compile(r"\b(?:by|contact|dear|dr|mr|mrs|ms|name|patient|sincerely)\b"),
    "local_phone": re.compile(r"\b(?:call|cell|contact|fax|mobile|phone|tel)\b"),
}
_AGAINST = {
    "secret": re.compile(r"\b(?:checksum|commit|digest|md5|path|sha1|sha256|url|uuid)\b|://"),
    "person": re.compile(r"\b(?:airport|avenue|college|saint|school|st|street|university)\b"),
    "local_phone": re.compile(r"\b(?:invoice|isbn|order|part|serial|version)\b"),
}
#: Words that make a capitalised pair the name of something else.
_NO_PERSON = re.compile(r"\b(?:airport|avenue|bank|church|college|company|corporation|department|foundation|institute|license|park|public|river|road|"
                        r"school|software|square|street|university)\b")


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the exact kinds, by kind and start."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(_LOCAL_PART))
        found = _DOMAIN.match(text, at) if local else None
        done = found.end() if found else at + 1
        if found:
            spans.append((0, at - local, done))
        at = text.find("@", done)
    if _DIGIT.search(text):
        for kind, pattern, valid in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
            spans += [(kind, *m.span()) for m in pattern.finditer(text) if valid(m.group())]
    return spans


def _is_ip(found: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))


def _is_card(found: str) -> bool:
    digits = [int(c) for c in found if c not in " -"] if len(found) <= 37 else []
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(c.isdigit() for c in found) <= 15


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[dict]:
    """Possible personal data outside the ``taken`` spans, with a vote per
    labeler (``+``, ``-``, or ``0`` for none) and the classifier's features."""
    starts, ends = _covered(taken)
    for kind, pattern in _CANDIDATES.items():
        if kind != "person" and not _DIGIT.search(text):
            continue
        for value, start, end in _names(text) if kind == "person" else ((m.group(), *m.span()) for m in pattern.finditer(text)):
            if kind == "secret" and (not _DIGIT.search(value) or value.translate(_NO_LETTERS) == value):
                continue
            last = bisect_left(starts, end) - 1
            if last >= 0 and ends[last] > start:
                continue
            before, after = text[max(0, start - CONTEXT_CHARS):start], text[end:end + 1]
            yield {"kind": KINDS.index(kind), "start": start, "end": end, "votes": _votes(kind, value, before),
                   "features": [f"{kind} {f}" for f in _features(value, before, after)]}


def _covered(spans: list[tuple[int, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order and apart."""
    starts, ends = [], []
    for start, end in sorted((a, b) for _, a, b in spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _names(text: str) -> Iterator[tuple[str, int, int]]:
    """Capitalised pairs of words that begin with a listed name or follow a word
    that speaks for a person."""
    done = 0
    for match in _CANDIDATES["person"].finditer(text):
        value, start = match.group(1), match.start()
        first, last = value.split(" ")
        end = start + len(value)
        if start < done or _FOR["person"].fullmatch(first.lower()):
            continue
        if not _is_given(first):
            if _is_given(last) and text[end:end + 1] == " " and text[end + 1:end + 2].isupper():
                continue  # the name begins with the next word
            if not _FOR["person"].search(text[max(0, start - CONTEXT_CHARS):start].lower()):
                continue
        done = end
        yield value, start, end


def _is_given(name: str) -> bool:
    return name in GIVEN_NAMES or name.split("-")[0] in GIVEN_NAMES


_NO_LETTERS = {c: None for c in map(ord, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")}


def _votes(kind: str, value: str, before: str) -> str:
    words, nearest = before.lower(), before.rstrip(" ")[-1:]
    if kind == "secret":
        pieces = re.split(r"[_+/=-]+", value)
        form = "+" if len(max(pieces, key=len)) >= 20 else "-"
        listed = "+" if value.startswith(KEY_PREFIXES) else "-" if sum(p.isalpha() or p.isdigit() for p in pieces) > len(pieces) / 2 else "0"
        place = "+" if nearest in tuple("\"'=:`") else "0"
    elif kind == "person":
        first, last = value.split(" ")
        other = bool(_NO_PERSON.search(value.lower()))
        form = "+" if len(last) > 2 and first != last and not other else "-"
        listed = "+" if _is_given(first) else "-" if other else "0"
        place = "-" if re.search(r"\b(?:an?|the) $", words) else "0" if nearest in tuple(".!?\n") else "+"
    else:
        form = "+" if len(set(re.sub(r"[0-9()]", "", value[4:]))) <= 2 else "-"
        listed, place = "+" if value.startswith("(") else "0", "-" if nearest in tuple("#$€£") else "0"
    return form + listed + place + ("+" if _FOR[kind].search(words) else "0") + ("-" if _AGAINST[kind].search(words) else "0")


def _features(value: str, before: str, after: str) -> list[str]:
    words = re.findall(r"\w+", before.lower())
    shape = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "9", value)))
    return ["", f"word {words[-1] if words else ''}", f"last {before[-1:]}", f"next {after}", f"length {len(value) // 8}",
            f"shape {shape if len(shape) < 12 else 'mixed'}", f"upper {value.isupper()}", f"lower {value.islower()}"]


_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct([*_SPAN, ("votes", pa.string()), ("features", pa.list_(pa.string()))])


_SCANNED = ("exact array<struct<kind: int, start: int, end: int>>, "
            "found array<struct<kind: int, start: int, end: int, votes: string, features: array<string>>>")


def _scan(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        text = text.as_py() or ""
        exact = exact_spans(text)
        rows.append({"exact": [dict(zip(("kind", "start", "end"), s)) for s in exact], "found": list(candidates(text, exact))})
    return pa.array(rows, pa.struct([("exact", pa.list_(_SPAN)), ("found", pa.list_(_FOUND))]))


def vote_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that each vote pattern stands for personal data.

    ``votes`` (pattern, labeler) holds 1, -1 and 0. Expectation-maximisation
    alternates between these chances and each labeler's habit of voting on true
    and on false candidates, starting from the balance of votes.
    """
    says = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    chance = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        likely = []
        for weight in (counts * (1 - chance), counts * chance):
            habit = np.einsum("p,plv->lv", weight, says) + 1
            habit /= habit.sum(axis=1, keepdims=True)
            likely.append(np.log(weight.sum() + 1) + np.einsum("plv,lv->p", says, np.log(habit)))
        chance = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -500, 500)))
    return chance


def _judged(found: DataFrame) -> DataFrame | None:
    """The candidates that the trained classifier takes for personal data."""
    patterns = found.groupBy("kind", "votes").count().toPandas()  # at most 3 ** 5 patterns a kind
    if patterns.empty:
        return None
    votes = np.array([[("-0+".index(v)) - 1 for v in p] for p in patterns["votes"]])
    patterns["chance"] = 0.0
    for kind in patterns["kind"].unique():
        mine = (patterns["kind"] == kind).to_numpy()
        patterns.loc[mine, "chance"] = vote_posteriors(votes[mine], patterns["count"].to_numpy()[mine])
    chances = found.sparkSession.createDataFrame(pd.DataFrame(patterns[["kind", "votes", "chance"]]), "kind int, votes string, chance double")
    hashed = HashingTF(numFeatures=FEATURES, inputCol="features", outputCol="hashed").transform(found)
    labelled = hashed.join(F.broadcast(chances), ["kind", "votes"]).select("hashed", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("chance").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (1 - F.col("chance")).alias("weight")))).alias("x")).select("hashed", "x.*")
    model = LogisticRegression(featuresCol="hashed", weightCol="weight", maxIter=30, regParam=1e-3, standardization=False).fit(labelled)
    return model.transform(hashed).where(vector_to_array("probability")[1] > 0.5).select("row", "kind", "start", "end")


def find_personal_data(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with ``exact_spans`` and ``pii_spans`` (all spans), arrays of
    ``kind`` (a position in ``KINDS``), ``start`` and ``end`` (code points),
    sorted by these. Columns of these names are replaced.

    The spans are those of ``text``. Null and empty texts have none. Repeated rows are judged each; an
    empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    kept = [c for c in keep or docs.columns if c.lower() not in ("exact_spans", "pii_spans")]
    # Stored once, since a second pass over the texts would cost more.
    read = docs.select(*kept, arrow_udf(_scan, _SCANNED).asNondeterministic()(F.col("text").cast("string")).alias("__found")) \
        .withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    found = read.select(F.col("__row").alias("row"), F.explode("__found.found").alias("f")).select("row", "f.*")
    chosen, exact = _judged(found), F.col("__found.exact")
    if chosen is None:
        return read.select(*kept, exact.alias("exact_spans"), exact.alias("pii_spans"))
    more = chosen.groupBy(F.col("row").alias("__row")).agg(F.collect_list(F.struct("kind", "start", "end")).alias("__more"))
    return read.join(more, "__row", "left").select(*kept, exact.alias("exact_spans"), F.array_sort(
        F.concat(exact, F.coalesce("__more", F.slice(exact, 1, 0)))).alias("pii_spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redacted(text: Column | str, spans: Column | str) -> Column:
    """The text with every span replaced by its kind, as in ``<email>``. Of
    spans that overlap, the first gives the name. Null text stays null."""
    return arrow_udf(_redacted, "string")(text, spans)


def _redacted(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, found in zip(texts, spans):
        text, pieces, done = text.as_py(), [], 0
        for span in sorted(found.as_py() or [], key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= done:
                pieces += [text[done:span["start"]], f"<{KINDS[span['kind']]}>"]
            done = max(done, span["end"])
        rows.append(text if text is None else "".join(pieces) + text[done:])
    return pa.array(rows, pa.string())


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the exact kinds, their digest, and all spans of every document."""
    found = find_personal_data(read_collection(spark, root, "documents"), keep=["doc_id"])
    counts = [F.expr(f"bigint(size(filter(exact_spans, s -> s.kind = {k})))").alias(f"n_{name}") for k, name in enumerate(EXACT_KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("exact_spans")), 256).alias("base_sha256"),
                        spans_text(F.col("pii_spans")).alias("spans"))
