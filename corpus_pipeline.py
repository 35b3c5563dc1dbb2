"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns, including extra columns with any name. Empty input produces empty output.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from instep.llm.language import learn_languages
from instep.llm.mixing import mix_sources
from instep.llm.near_duplicates import drop_near_duplicates
from instep.llm.packing import bucket_sequences
from instep.llm.quality import importance_resample
from instep.llm.queries import document_pieces, read_table, trusted_documents
from instep.sources.scratch import scratch_scope, work_folder, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample towards the documents labelled good, dropping null and blank texts.

    Duplicate rows are kept or dropped together. If there are no labels, all other rows are kept.
    """
    target = trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    return importance_resample(docs, target).sample


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written in one of the corpus languages, regardless of their own label.

    Drops texts that are null or have no letters. Without language labels, keeps all other rows.
    """
    return learn_languages(docs).keep_known(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group and all null-id rows."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the tokens without replacement, as evenly across sources as possible.

    Upsampling small sources would undo the deduplication. Null is treated as a separate source.
    """
    return mix_sources(
        docs, target_entropy=1.0, max_repeats=1.0, budget_share=0.8
    ).documents


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence with its token ids and checksum. Treats null text as empty."""
    return bucket_sequences(
        document_pieces(docs).withColumn("ids_crc32", crc32("token_ids"))
    )


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("mixing", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to the shared folder."""
    folder = work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), posixpath.join(folder, name))
    return docs
