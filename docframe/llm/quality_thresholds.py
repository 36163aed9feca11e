"""Quality rules whose cutoffs limit how many good documents they reject.

Each rule measures a share of the text (symbols, capitals, exclamation marks,
repeated lines, repeated words) and rejects documents above a cutoff. The
cutoffs come from labelled documents, per stratum: going from the loosest to
the strictest, a cutoff is taken as long as an exact binomial test shows that
it rejects fewer good documents than the allowed share. Testing in a fixed
order and stopping at the first failure needs no correction along the cutoffs;
the error level is divided among the rules and strata, so that with the stated
confidence no stratum loses more than ``max_rejection`` of its good documents.
A stratum with too few labels for such a proof keeps its documents.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docframe.session import shared_dir
from docframe.sources.tables import read_collection

#: Share of a stratum's good documents that all rules together may reject.
MAX_REJECTION = 0.05
#: Chance that the limit fails in any stratum.
ERROR_LEVEL = 0.05
#: Cutoffs of every rule, from loose to strict.
CUTOFFS = (0.5, 0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)

_SPACES = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What each rule measures, from the columns of ``text_signals``.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclamations / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}


def _with(value: Column, use) -> Column:
    """``use`` of a value that is computed once, however often ``use`` needs it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(words: Column, width: int) -> Column:
    """Words inside windows of ``width`` words that occur twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _with(placed, lambda s: F.filter(F.transform(s, lambda x, j: F.when(
            (x["h"] == F.get(s, j - 1)["h"]) | (x["h"] == F.get(s, j + 1)["h"]), x["i"])), lambda i: i.isNotNull()))
        return F.aggregate(
            F.array_sort(repeated), F.struct(F.lit(-width).alias("at"), F.lit(0).alias("n")),
            lambda a, i: F.struct(i.alias("at"), (a["n"] + F.least(F.lit(width), i - a["at"])).alias("n")), lambda a: a["n"])

    windows = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.sequence(F.lit(0), F.size(h) - width), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])))
    repeats = _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) >= width, repeats).otherwise(0).cast("long")


def text_signals(docs: DataFrame, window_words: int = 5) -> DataFrame:
    """``docs`` (``text``) with counts per text; a null text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    blank = F.translate(text, _SPACES, " " * len(_SPACES))
    split = docs.withColumn("__words", F.filter(F.split(blank, " "), lambda w: w != "")) \
        .withColumn("__lines", F.filter(F.split(text, "\n"), lambda line: F.translate(line, _SPACES, "") != ""))
    return split.select(
        *docs.columns,
        F.size("__words").cast("long").alias("n_words"),
        F.length(F.translate(text, _SPACES, "")).cast("long").alias("word_chars"),
        _count(text, _SYMBOLS).alias("n_symbols"),
        _count(text, _CAPITALS).alias("n_capitals"),
        _count(text, "!").alias("n_exclamations"),
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("__words"), window_words).alias("n_repeat_words"))


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of ``n!``: exact up to 20, then Stirling's series."""
    x = F.greatest(n, F.lit(20)).cast("double")
    series = x * F.log(x) - x + 0.5 * F.log(2 * F.pi() * x) + 1 / (12 * x) - 1 / (360 * F.pow(x, 3)) + 1 / (1260 * F.pow(x, 5))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Chance of at most ``hits`` in ``trials`` at ``rate``, to double precision;
    1 where ``hits`` is not below the expected number.

    Terms are added downwards from ``hits``, where they are largest, until they
    are too small to change the sum.
    """
    top = F.exp(_log_factorial(trials) - _log_factorial(hits) - _log_factorial(trials - hits)
                + hits * F.log(F.lit(rate)) + (trials - hits) * F.log(F.lit(1 - rate)))
    lowest = F.greatest(F.lit(1), hits - F.ceil(12 * F.sqrt(trials * rate)) - 50).cast("long")
    terms = F.when(hits >= 1, F.sequence(hits.cast("long"), lowest, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(
        terms, F.struct(top.alias("term"), top.alias("sum")),
        lambda a, i: _with(a["term"] * i * (1 - rate) / ((trials - i + 1) * rate),
                           lambda t: F.struct(t.alias("term"), (a["sum"] + t).alias("sum"))), lambda a: a["sum"])
    return F.when(hits >= trials * rate, F.lit(1.0)).otherwise(total)


def certified_cutoffs(good: DataFrame, rules: list[str], max_rejection: float = MAX_REJECTION,
                      error_level: float = ERROR_LEVEL, cutoffs: tuple[float, ...] = CUTOFFS) -> DataFrame:
    """Strictest proven cutoff per ``stratum`` and rule: ``(stratum, cutoffs)``,
    a map from rule to cutoff without the rules for which nothing is proven.

    ``good`` has a row per good document with ``stratum`` and a column per rule.
    """
    above = [F.count_if(F.col(r) > c).alias(f"{r}:{k}") for r in rules for k, c in enumerate(cutoffs)]
    counts = good.groupBy("stratum").agg(F.count("*").alias("n"), *above)
    strata = max(1, good.select("stratum").distinct().count())
    tests = counts.select("stratum", "n", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(k).alias("k"), F.lit(c).alias("cutoff"), F.col(f"`{r}:{k}`").alias("hits"))
        for r in rules for k, c in enumerate(cutoffs)])).alias("t")).select("stratum", "n", "t.*")
    chance = binomial_tail(F.col("hits"), F.col("n"), max_rejection / len(rules))
    in_order = Window.partitionBy("stratum", "rule").orderBy("k")
    passed = tests.withColumn("proven", F.min((chance <= error_level / len(rules) / strata).cast("int")).over(in_order))
    return passed.where("proven = 1").groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff")) \
        .groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Signals and verdict (``base_failed``, ``failed_rules``, ``kept``) for every row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and the ``stratum`` column, whose null
    values form a stratum; ``labels`` has ``doc_id`` and ``quality`` (1 is
    good). Documents of under 10 words or with over a fifth of their words in
    repeated windows always fail, null and empty texts among them. A document
    labelled more than once is good if all its labels are. Repeated documents
    are judged alike; other columns are ignored; an empty table gives no rows,
    and without labels only the fixed rules apply.
    """
    shared_dir(docs.sparkSession)
    read = docs.select("doc_id", "text", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    shares = {r: F.coalesce(F.expr(f"try_divide({e.replace(' / ', ', ')})"), F.lit(0.0)) for r, e in RULES.items()}
    rows = text_signals(read).drop("text").withColumn("base_failed", failed).withColumns(shares).checkpoint()
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1")
    # Stored first, so that the join sees its size and can split a stratum with many documents.
    cutoffs = certified_cutoffs(rows.where("not base_failed").join(good, "doc_id", "left_semi"), list(RULES)).checkpoint()
    broken = F.array_compact(F.array(*[F.when(F.col(r) > F.col("cutoffs")[r], F.lit(r)) for r in RULES]))
    return rows.join(cutoffs, "stratum", "left").withColumn("failed_rules", broken) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("stratum", "cutoffs")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs learned per language."""
    judged = judge_quality(read_collection(spark, root, "documents"), read_collection(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")
