"""From raw documents to training sequences.

Each stage takes the documents that the one before it kept, and all but the
last return documents again, with the same columns.  Between stages the table
is written to the cluster's shared folder and read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockstat.llm.folders import written
from dockstat.llm.language import UNDETERMINED, language_of, learn_languages
from dockstat.llm.line_dedup import remove_repeated_lines
from dockstat.llm.near_dedup import near_duplicates
from dockstat.llm.packing import pack_documents
from dockstat.llm.secrets import redacted, with_secret_spans

SEQUENCE = 2048  # ids in a training sequence


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language; documents without any letter go.  If no
    document has a language to learn from, ``lang`` stays as it is."""
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", language_of(F.col("text"), model))
    return (found.where(F.col("_found.lang_pred") != UNDETERMINED)
            .withColumn("lang", F.col("_found.lang_pred")).select(docs.columns))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in an earlier document; documents of which
    nothing is left go."""
    cut = remove_repeated_lines(docs, min_words=50)
    return _with_lengths(cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S")), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    kept = near_duplicates(docs, percent=80).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    found = with_secret_spans(docs)
    return _with_lengths(found.withColumn("text", redacted(F.col("text"), F.col("secret_spans"))), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer, SEQUENCE, keep_words=False)


def _with_lengths(changed: DataFrame, docs: DataFrame) -> DataFrame:
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


STAGES = [
    ("language identification", keep_languages),
    ("repeated lines", cut_repeated_lines),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequences of ``documents`` in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
