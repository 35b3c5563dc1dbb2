"""Predefined queries that apply each operator to a full table in a data directory.

Where a result can be expressed in plain DuckDB SQL, a reference query follows the Spark query. The
reference SQL is not designed to scale; the tests use it to verify the Spark results.
"""

from __future__ import annotations

import os
import posixpath
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2

from instep.llm.embedding_dedup import cluster_embeddings
from instep.llm.frames import with_join_hint, hash_sample
from instep.llm.language import learn_languages
from instep.llm.mixing import mix_sources
from instep.llm.near_duplicates import near_duplicate_classes
from instep.llm.packing import bucket_sequences, decompose_documents
from instep.llm.quality import importance_resample
from instep.llm.search import quantised_terms, top_k_search
from instep.llm.toxicity import ToxicityModel
from instep.llm.urls import ALLOW, BLOCK, apply_url_rules, rule_table
from instep.llm.warc_files import CorruptArchiveError, normalise_archives
from instep.llm.warc_pages import read_pages, write_pages
from instep.sources.scratch import materialize, work_folder
from instep.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CAPTURE_TIME = datetime(2024, 1, 15, tzinfo=UTC)

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` as stored, without converting empty strings to null."""
    return spark.read.parquet(table_path(data_dir, name))


def trusted_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Return the documents for a hash sample of about ``max_examples`` high-quality labels."""
    high_quality_ids = labels.where(col("quality") == 1).select("doc_id")
    sampled_ids = materialize(hash_sample(high_quality_ids, "doc_id", max_examples))
    return docs.select("doc_id", "text").join(
        with_join_hint(sampled_ids), "doc_id", "left_semi"
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces of up to 4,096 tokens.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return decompose_documents(docs, path, END_OF_DOCUMENT, max_length=4096)


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th vector by quantised inner product."""
    vectors = quantised_terms(read_table(spark, data_dir, "embeddings"), scale=1024)
    neighbours = top_k_search(
        vectors, vectors.where(col("id") % 100 == 0), k=10, skip_own_id=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_dot_product(q.weights, d.weights) DESC, d.vec_id
       )::INTEGER AS rank,
       d.vec_id,
       list_dot_product(q.weights, d.weights)::BIGINT AS score
FROM quantised q JOIN quantised d ON d.vec_id <> q.vec_id
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    prediction = learn_languages(docs.where(~held_out)).predict("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", col("guess.language").alias("lang_pred"), "guess.score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the toxicity probability of every document, holding out a fifth from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels")
    model = ToxicityModel.fit(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching URL rule. Unmatched URLs are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rule_table(spark, URL_RULES)).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.9, component and ``kept`` flag."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), min_cosine=0.9)


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b
      ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id,
       (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached r
GROUP BY vec_id
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sampling decision for a high-quality target."""
    docs = read_table(spark, data_dir, "documents")
    target = trusted_documents(docs, read_table(spark, data_dir, "labels"))
    return importance_resample(docs, target).decisions


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's sequence assignment, with a checksum in place of token ids."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"))
    checksum = crc32("token_ids").alias("ids_crc32")
    return bucket_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training schedule for a corpus-sized mixture with near-uniform source weights."""
    mixture = mix_sources(read_table(spark, data_dir, "documents"))
    return mixture.schedule.select(
        "doc_id", "source", "tokens", "weight", "epoch", "position"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pages as seekable, indexed WARC archives, then read back and list the records."""
    work_dir = work_folder(spark, "archives")
    export_dir = posixpath.join(work_dir, "written")
    seekable_dir = posixpath.join(work_dir, "seekable")
    write_pages(read_table(spark, data_dir, "pages"), export_dir, CAPTURE_TIME)
    if (
        failure := normalise_archives(spark, export_dir, seekable_dir)
        .dropna(subset="error")
        .first()
    ):
        raise CorruptArchiveError(f"{failure.source}: {failure.error}")
    return read_pages(spark, seekable_dir).select(
        "page_id",
        octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referred AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referred
"""


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps it."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
