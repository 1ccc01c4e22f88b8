"""The corpus jobs as reports over a folder of tables.

Each function takes ``(spark, tables_dir)`` and applies one operator to its
whole table; checksums stand for texts and ids, which would make the reports
as large as the corpus.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .exact_dedup import exact_duplicates
from .folders import new_folder
from .language import identify_languages, learn_languages
from .line_dedup import remove_repeated_lines
from .near_dedup import near_duplicates
from .neighbours import nearest_neighbours
from .packing import pack_documents
from .phrases import find_phrases, first_phrases
from .pieces import encode_pieces
from .quality import learn_quality, score_quality
from .resharding import reshard
from .secrets import KINDS, spans_as_text, with_secret_spans
from .token_index import read_token_shards, write_token_shards


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds == fold


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score, by a network trained on the labelled
    documents outside the held-out third."""
    docs = _documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "quality")
    network = learn_quality(docs, labels.where(~_held_out("doc_id", 3, 1)))
    return score_quality(docs, network).select(
        "doc_id", _held_out("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by a model that learned from the documents
    outside the held-out fifth."""
    docs = _documents(spark, tables_dir).select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~_held_out("doc_id", 5, 0)))
    return identify_languages(docs, model).select(
        "doc_id", _held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return (exact_duplicates(spark, f"{tables_dir}/documents.parquet")
            .withColumnRenamed("digest", "text_sha256"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets: numbers of the known forms, a digest of their
    spans, and all spans."""
    found = with_secret_spans(_documents(spark, tables_dir).select("doc_id", "text"))
    known = F.filter("secret_spans", lambda s: s["kind"] < KINDS.index("random"))
    number = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", number("assign").alias("n_assign"), number("access").alias("n_access"),
        number("hex").alias("n_hex"), F.sha2(spans_as_text(known), 256).alias("base_sha256"),
        spans_as_text(F.col("secret_spans")).alias("spans"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the passages of 50 words or more that
    stand earlier, and the documents where they stand first."""
    return remove_repeated_lines(_documents(spark, tables_dir).select("doc_id", "text"), min_words=50)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies."""
    return near_duplicates(_documents(spark, tables_dir), percent=85)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in the token shards, with a checksum of its ids
    as read back from them."""
    path = new_folder(spark, "token-shards")
    write_token_shards(_documents(spark, tables_dir), path, _tokenizer("byte_bpe_50k.json"))
    return read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def sentence_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of SentencePiece ids, with digests of the ids
    and of the text that they decode to."""
    found = encode_pieces(_documents(spark, tables_dir), _tokenizer("piece_bpe_32k.model"))
    return found.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's pieces with their places in sequences of 2048 ids."""
    packed = pack_documents(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json"), 2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's first 2000 phrases of two or three words."""
    found = find_phrases(_documents(spark, tables_dir), min_count=10, max_words=3, min_share=50)
    return first_phrases(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place after the table's files became 16 shards with
    equal numbers of documents, with the size and a checksum of its text."""
    placed = reshard(spark, f"{tables_dir}/documents.parquet", new_folder(spark, "shards"), 16)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
