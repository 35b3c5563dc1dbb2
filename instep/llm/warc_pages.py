"""Read and write web pages as WARC archives with payload deduplication.

Spark's text writer supports any file system, but compresses each file as a single stream.
:func:`instep.llm.warc_files.normalise_archives` then makes the files seekable for reading back.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha2,
    struct,
    when,
)

from instep.llm.frames import join_lookup
from instep.llm.warc_files import RECORD_END, read_index, record_span_key, with_payloads
from instep.sources.scratch import materialize

# The profile that the WARC 1.1 standard defines for a revisit with an unchanged payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def _record_id(id_column: str) -> Column:
    page_id = coalesce(col(id_column).cast("string"), lit(""))
    return concat(lit("<urn:page:"), page_id, lit(":"), "digest", lit(">"))


def _parse_page_id(record_id_column: str) -> Column:
    return regexp_extract(record_id_column, r"^<urn:page:(-?\d+):", 1).try_cast(
        "bigint"
    )


def _target_uri() -> Column:
    """Return the URL with whitespace percent-encoded to prevent header injection."""
    uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in "\t\n\r ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def _record(captured_at: datetime) -> Column:
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(col("id"))
    http_header = concat(lit(_HTTP_HEADER), octet_length("payload"), lit("\r\n\r\n"))
    body = when(is_revisit, "").otherwise(col("payload"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    return concat_ws(
        "\r\n", lit("WARC/1.1"), *lines, lit(""), concat(http_header, body)
    )


def write_pages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to a new ``folder``, with the UTF-8 HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest integer
    id is written as a response, and the others as revisits that refer to it. Smaller payloads are
    always written as responses.

    Null HTML is treated as empty, and a null or empty URL becomes ``about:blank``. A page with a
    null id is never referenced. Duplicate rows each get a record. Other columns are ignored.
    """
    rows = pages.select(
        col(id_column).cast("bigint").alias("id"),
        col(url_column).alias("url"),
        coalesce(html_column, lit("")).alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = (
        rows.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    records = join_lookup(rows, originals, ["digest"], "left").select(
        _record(captured_at)
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=RECORD_END)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from normalised archives, each with its full payload.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page id) and
    ``payload``. A revisit's payload is fetched from its response through the index, so no payload
    is shuffled; it is null if that response is missing from the folder. Page ids are null for
    archives written by other tools.
    """
    location_columns = ("archive", "offset", "length")
    index = materialize(read_index(spark, folder).withColumn("span", record_span_key()))
    responses = index.where(col("record_type") == "response")
    originals = (
        responses.groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(struct(*location_columns)).alias("first"))
        .select("refers_to", "first.*")
    )
    revisits = index.where(col("record_type") == "revisit").drop(*location_columns)
    resolved = join_lookup(revisits, originals, ["refers_to"], "left")
    # Partition revisits by their own location to avoid skew from heavily duplicated pages.
    return with_payloads(responses.unionByName(resolved), col("span")).select(
        _parse_page_id("record_id").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        "payload",
    )
