"""Document quality from the text and from the company it keeps.

A classifier of words and of the text's form gives each document's own
evidence. Documents of one site resemble each other, so a site's average is a
better prior than the average of all. Sites are nested (host, then section),
and each level's average is shrunk towards the level above. How far is learned
from the data: by the variance within groups against that between them, so
that a site with few documents stays near the global prior.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.session import shared_dir
from docframe.sources.tables import read_collection

#: Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
#: Hashed features of the classifier.
FEATURES = 1 << 17
#: Odds beyond which a prior or a document's own evidence does not go.
LARGEST_LOGIT = 12.0

_SYMBOLS = "#*$%&|<>!"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _share(text: Column, characters: str) -> Column:
    return 1 - F.length(F.translate(text, characters, "")) / F.greatest(F.length(text), F.lit(1))


def text_features(text: Column) -> Column:
    """Distinct words in lower case, and words for the shares of symbols,
    capitals and repeated words, in steps of a factor of two."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    step = lambda name, share: F.concat(F.lit(f"<{name}> "), F.floor(F.log2(share + 0.001)).cast("string"))
    return F.element_at(F.transform(F.array(F.struct(F.size(words).alias("n"), F.array_distinct(words).alias("distinct"))), lambda w: F.concat(
        w["distinct"], F.array(step("symbols", _share(text, _SYMBOLS)), step("capitals", _share(text, _CAPITALS)),
                               step("fresh", F.size(w["distinct"]) / F.greatest(w["n"], F.lit(1))), step("length", w["n"].cast("double"))))), 1)


def _hashed(docs: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features") \
        .transform(docs.withColumn("words", text_features(F.col("text")))).drop("words", "text")


def train_classifier(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> tuple[LogisticRegressionModel, float] | None:
    """A classifier and the share of good documents it saw, or nothing without
    labels of both kinds. ``labels`` has ``doc_id`` and ``good`` (0 or 1)."""
    chosen = labels.where("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").cast("double").alias("good")) \
        .orderBy(F.xxhash64("doc_id")).limit(limit)
    rows = _hashed(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).checkpoint()  # at most ``limit`` documents
    share = rows.agg(F.avg("good")).first()[0]
    if share is None or share in (0.0, 1.0):
        return None
    return LogisticRegression(labelCol="good", regParam=0.0005, elasticNetParam=1.0, maxIter=60, standardization=False).fit(rows), share


def _logit(share: Column | float) -> Column:
    share = F.lit(share) if isinstance(share, float) else share
    return F.greatest(F.lit(-LARGEST_LOGIT), F.least(F.lit(LARGEST_LOGIT), F.log(share / (1 - share))))


def shrinkage(groups: DataFrame, within: Column | str) -> float:
    """How many documents the level above counts for.

    ``groups`` has per group ``n`` documents with the sums ``s`` of their
    values and ``ss`` of the squares; ``within`` is the mean of the level above.
    """
    within = F.col(within) if isinstance(within, str) else within
    total = groups.agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"), F.count("*").alias("groups"),
        F.sum(F.col("ss") - F.col("s") * F.col("s") / F.col("n")).alias("inner"),
        F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - within, 2)).alias("outer"))
    variance = F.greatest(F.col("inner") / F.greatest(F.col("n") - F.col("groups"), F.lit(1)), F.lit(1e-9))
    between = (F.col("outer") - F.col("groups") * variance) / F.col("n")
    strength = total.select(F.greatest(F.lit(1.0), F.least(F.lit(1e6), variance / F.greatest(between, F.lit(1e-12))))).first()[0]
    return 1.0 if strength is None else strength


def site_posteriors(docs: DataFrame, labels: DataFrame, host: str = "source", section: str = "lang") -> DataFrame:
    """``doc_id``, ``evidence`` (log odds from the text alone), ``host_prior``,
    ``prior`` (of the section, without the document itself) and ``score``, the
    chance that the document is good, for every row of ``docs``.

    Null hosts and sections form groups of their own. Null and empty texts are
    judged by their form like any other. Repeated rows are judged each, other
    columns are ignored, an empty table gives no rows. Without labels of both
    kinds nothing is known: every score is 0.5.
    """
    shared_dir(docs.sparkSession)
    read = docs.select("doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col(section).cast("string"), F.lit("")).alias("section"))
    trained = train_classifier(docs, labels)
    if trained is None:
        return read.select("doc_id", *(F.lit(x).alias(n) for n, x in (("evidence", 0.0), ("host_prior", 0.5), ("prior", 0.5), ("score", 0.5))))
    model, share = trained
    rows = model.transform(_hashed(read)).select("doc_id", "host", "section", vector_to_array("probability")[1].alias("p")).checkpoint()

    sections = rows.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum("p").alias("s"), F.sum(F.col("p") * F.col("p")).alias("ss")).checkpoint()
    hosts = sections.groupBy("host").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    overall = sections.agg(F.sum("s") / F.sum("n")).first()[0] or share
    strength = shrinkage(hosts, F.lit(overall))
    hosts = hosts.select("host", ((F.col("s") + strength * overall) / (F.col("n") + strength)).alias("host_prior"))
    sections = sections.join(hosts, "host").select("host", "section", "n", "s", "ss", "host_prior").checkpoint()
    strength = shrinkage(sections, "host_prior")

    evidence = _logit(F.col("p")) - _logit(share)
    prior = (F.col("s") - F.col("p") + strength * F.col("host_prior")) / (F.col("n") - 1 + strength)
    return rows.join(sections, ["host", "section"]).select("doc_id", evidence.alias("evidence"), "host_prior", prior.alias("prior")) \
        .withColumn("score", 1 / (1 + F.exp(-F.col("evidence") - _logit(F.col("prior")))))


def good_labels(labels: DataFrame) -> DataFrame:
    """A document is good if its quality is and it is not toxic."""
    return labels.select("doc_id", F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0).alias("good"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    found = site_posteriors(read_collection(spark, root, "documents"), good_labels(read_collection(spark, root, "labels")))
    return found.withColumn("kept", F.col("score") >= 0.5)
