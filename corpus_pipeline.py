"""From raw documents to training windows, in five stages.

``run`` applies ``STAGES`` to the ``documents`` table. Every stage takes all
that its predecessor kept, and its result is stored in the cluster's shared
folder before the next one starts, so a lost executor repeats one stage at most.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docframe.llm.decontamination import contamination
from docframe.llm.language import language_of, learned_from
from docframe.llm.packing import pack_documents
from docframe.llm.personal_data import find_personal_data, redacted
from docframe.llm.simhash import near_duplicates
from docframe.session import new_run_id, shared_dir
from docframe.sources.tables import read_collection

#: A language must hold at least this share of a document's letters.
LEAST_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, most of them in one language. Documents without
    an id go too, as the later stages could not name them. Where no document
    names its language, there is none to compare with, and all with letters stay."""
    named = docs.where("doc_id is not null")
    model = learned_from(named)
    if not model.languages:
        return named.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = named.withColumn("__language", language_of(spark, model, F.col("text")))
    return found.where((F.col("__language.lang") != "und") & (F.col("__language.score") >= LEAST_LANGUAGE_SHARE)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest
    id. Null texts and texts without words form one group."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the ``benchmark`` texts. Null and empty
    texts have none and stay."""
    hit = contamination(docs, read_collection(spark, sf_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(hit, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the kind in place of every piece of personal data.
    Null and empty texts stay as they are, and so do columns that have the names
    of the spans."""
    own = {c: f"__own_{c}" for c in docs.columns if c.lower() in ("exact_spans", "pii_spans")}
    masked = find_personal_data(docs.withColumnsRenamed(own)).withColumn("text", redacted("text", "pii_spans"))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns])


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in training windows, one row per piece. A null
    or empty text is one end token."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed windows of ``documents``, read from the last stage's files."""
    folder = f"{shared_dir(spark)}/corpus/{new_run_id()}"
    docs = read_collection(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
