"""The operators applied to the tables of a folder (`documents`, `embeddings`, `pages`, `labels`, `benchmark`), whole
tables and whole texts. Each function takes the session and the folder and returns what the operator
found, one row for each document, piece, vector or page."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordfuse.llm import bpe, embedding_links, jaccard_join, language, lexical_search, link_trust, packing, placement, pseudonyms, quality, token_counts, token_files
from recordfuse.session import scratch_path

#: Names of the shards that `document_shards` fills.
SHARDS = [f"shard-{i:03d}" for i in range(256)]
#: Rules of `url_verdicts`: verdict, then host and beginning of the path.
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]
#: Stands in for the secret key, which a real job passes to `pseudonyms.pseudonymize` itself.
EXAMPLE_KEY = "example key"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 90 % of their union."""
    return jaccard_join.jaccard_components(_table(spark, folder, "documents"), width=3, percent=90)


def near_equal_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings with a cosine of 0.9 or more, and the groups they form."""
    return embedding_links.near_embeddings(_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written by shard under the checkpoint folder; returns the shard that each was written to."""
    path = scratch_path(spark, "shards")
    documents = _table(spark, folder, "documents")
    placement.write_shards(documents, SHARDS, path)
    written = spark.read.schema(T.StructType([*documents.schema.fields, T.StructField("shard", T.StringType())])).parquet(path)
    return written.select("doc_id", "shard")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences of 1,024 tokens."""
    return packing.pack(_table(spark, folder, "documents"), with_ids=False).drop("ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    judged = quality.judge(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    first = ["doc_id", *quality.COUNTS[:5], "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    documents = _table(spark, folder, "documents")
    profiles = language.learn(documents.where(~_held_out()))
    return language.identify(documents, profiles).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, written under the checkpoint folder and read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = pa.array([zlib.crc32(v.as_buffer()) for v in batch.column("ids")], pa.int64())
            yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), crc], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, path).mapInArrow(sums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document and digests of its ids and of the text they decode to."""
    encoded = bpe.encode(_table(spark, folder, "documents"), "word_bpe_49k.json")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [v.as_buffer() for v in batch.column("ids")]
            texts = [v.as_buffer() for v in batch.column("decoded")]
            columns = [[len(v) // 4 for v in ids], *([hashlib.sha256(v).hexdigest() for v in values] for values in (ids, texts))]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymize(_table(spark, folder, "documents"), EXAMPLE_KEY)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for the URL of every page."""
    return link_trust.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 2,048 tokens."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
