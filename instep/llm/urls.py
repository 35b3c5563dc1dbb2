"""URL filtering with allow and block rules on host suffixes and path prefixes.

Every URL is expanded into the expressions that a rule could match: a host suffix followed by a
path prefix. These are equi-joined to the rules on a prefix of their SHA-256, each match is verified
against the full digest, and the longest matching rule applies. The work per URL therefore does
not grow with the number of rules. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    left,
    length,
    lit,
    map_from_entries,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    try_element_at,
)

from instep.llm.frames import restore_input_columns, join_lookup, alias_input_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a DataFrame from a short list of (verdict, host, path). Read long lists with Spark."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _lower_ascii(host: Column | str) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _url_part(url_column: str, group: int) -> Column:
    return coalesce(regexp_extract(url_column, _HOST_AND_PATH, group), lit(""))


def _short_hash(prefix_bytes: int) -> Column:
    hex_prefix = substring("digest", 1, 2 * prefix_bytes)
    return conv(hex_prefix, 16, 10).cast("bigint").alias("short_hash")


def _clean_rules(rules: DataFrame) -> DataFrame:
    cleaned = rules.select(
        "verdict",
        _lower_ascii("host").alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    return cleaned.where(
        col("verdict").isin(ALLOW, BLOCK)
        & col("host").rlike("^[^/]+$")
        & ((col("path") == "") | col("path").startswith("/"))
    )


def _group_by_short_hash(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Build a digest-to-rule map per short hash. The greatest rule struct takes precedence."""
    expression = concat("host", "path")
    rule = struct(
        length(expression).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        expression.alias("rule"),
    )
    return (
        rules.groupBy(sha2(expression, 256).alias("digest"))
        .agg(F.max(rule).alias("rule"))
        .groupBy(_short_hash(prefix_bytes))
        .agg(map_from_entries(collect_list(struct("digest", "rule"))).alias("rules"))
    )


def _hash_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Hash each host suffix and path prefix pair, for the depths and lengths used by the rules."""
    num_labels = size(split("host", r"\."))
    # Safe to collect: the size of both sets is bounded by the length of the longest rule.
    depths, lengths = rules.agg(
        collect_set(num_labels), collect_set(length("path"))
    ).first()
    suffix = call_function("substring_index", col("host"), lit("."), -col("depth"))
    expression = concat(suffix, left("path", col("length")))
    return (
        urls.withColumn("depth", explode(lit(depths).cast("array<int>")))
        .where(col("depth") <= num_labels)
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .where(col("length") <= length("path"))
        .select("host", "path", sha2(expression, 256).alias("digest"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    url_column: str = "url",
) -> DataFrame:
    """Add each page's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased,
    and the path from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no
    ``://``. ``rules`` has a ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its
    host and all subdomains when its path is a prefix of the URL's. The longest match wins; ties go
    to the longer host, then to block. With no match, the rule is null and ``default`` applies.

    A null rule path is treated as empty, and rules without a host or a valid verdict are ignored.
    Every page row is returned once, including duplicates. Existing columns with the four output
    names are replaced.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("a short hash has from 1 to 7 bytes")
    rules = _clean_rules(rules)
    parsed = alias_input_columns(
        pages,
        host=_lower_ascii(_url_part(url_column, 1)),
        path=_url_part(url_column, 2),
    )
    candidates = _hash_url_expressions(parsed.select("host", "path"), rules)
    candidates = candidates.select("*", _short_hash(prefix_bytes))
    best_rules = (
        join_lookup(
            candidates, _group_by_short_hash(rules, prefix_bytes), ["short_hash"]
        )
        .select(
            "host", "path", try_element_at("rules", col("digest")).alias("confirmed")
        )
        .dropna(subset="confirmed")
        .groupBy("host", "path")
        .agg(F.max("confirmed").alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    result = join_lookup(parsed, best_rules, ["host", "path"], "left").fillna(
        {"verdict": default}
    )
    return restore_input_columns(result, pages, "host", "path", "rule", "verdict")
