"""Allow and block rules for URLs, matched by hashed host suffixes and path prefixes."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    inline,
    left,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from curbside.llm.columns import text_or_empty, unique_column_name
from curbside.operators.joins import broadcast_if_small, key_weight, skew_aware_join
from curbside.workspace import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(action, host, path)`` rules. Read long lists from files."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<action: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_column: str = "url"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path`` columns, and can be any size. A
    rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence; ties go to the longer host, then to block. Unmatched URLs get the
    ``default`` verdict.

    To avoid comparing every URL with every rule, each URL is exploded into a few candidate lookup
    keys. These are prefiltered by a semi join on short hash prefixes, then joined on full digests.

    A URL that is null or lacks ``://`` has an empty host and path, and matches no rule. Rules
    without a host are ignored, and a null rule path is treated as empty. URLs can be any length,
    and duplicate rows each get a verdict. Existing columns named like the added ones are
    overwritten; all others are preserved, including nulls. Either input may be empty.
    """
    url = text_or_empty(url_column)
    host = _ascii_lower(regexp_extract(url, HOST_AND_PATH, 1))
    key_column = unique_column_name(pages, "url")
    match_column = unique_column_name(pages, "best")
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract(url, HOST_AND_PATH, 2)}
    )
    parsed = parsed.withColumn(key_column, _url_digest(col("host"), col("path")))

    rules = _hash_rules(rules)
    prefixes = rules.select(_digest_prefix(col("digest")).alias("prefix"))
    best_matches = (
        _build_lookup_keys(
            parsed.select(col(key_column).alias("url"), "host", "path"), rules
        )
        .join(
            broadcast_if_small(prefixes),
            _digest_prefix(col("digest")) == col("prefix"),
            "semi",
        )
        .join(broadcast_if_small(rules.select("digest", "standing")), "digest")
        .groupBy(col("url").alias(key_column))
        .agg(F.max("standing").alias(match_column), key_weight())
    )
    verdict = coalesce(col(match_column)["action"], lit(default))
    joined = skew_aware_join(parsed, materialize(best_matches), [key_column], "left")
    return joined.withColumns(
        {"rule": col(match_column)["rule"], "verdict": verdict}
    ).drop(key_column, match_column)


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's ``host``, ``path``, ``digest`` and precedence sort key (``standing``)."""
    host = _ascii_lower(text_or_empty("host"))
    path = text_or_empty("path")
    action = col("action")
    action_error = raise_error(
        concat(lit("Unknown rule action: "), text_or_empty("action"))
    )
    precedence = struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        (action == BLOCK).alias("blocks"),
        when(action.isin(ALLOW, BLOCK), action).otherwise(action_error).alias("action"),
        concat(host, path).alias("rule"),
    )
    hashed = rules.filter(host != "").select(
        host, path, _url_digest(host, path), precedence
    )
    return materialize(hashed.toDF("host", "path", "digest", "standing"))


def _build_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each ``url`` into one ``digest`` per candidate (host suffix, path prefix) pair.

    Candidates are limited to the host label counts and path lengths found in the rules, tracking
    paths with a trailing slash separately. The number of such counts and lengths is bounded by the
    length of the longest rule, regardless of how many rules there are.
    """
    depths, directory_lengths, other_lengths = rules.agg(
        collect_set(size(_host_labels(col("host")))),
        collect_set(when(col("path").endswith("/"), F.length("path"))),
        collect_set(when(~col("path").endswith("/"), F.length("path"))),
    ).first()

    host, path = col("host"), col("path")
    candidate_depths = F.filter(
        _sorted_int_array(depths), lambda depth: depth <= size(_host_labels(host))
    )
    candidate_lengths = concat(
        F.filter(
            _sorted_int_array(directory_lengths),
            lambda length: substring(path, length, 1) == "/",
        ),
        F.filter(
            _sorted_int_array(other_lengths), lambda length: length <= F.length(path)
        ),
    )
    host_suffix = expr("substring_index(host, '.', -depth)")
    return (
        urls.withColumn("depth", explode(candidate_depths))
        .withColumn("length", explode(candidate_lengths))
        .select(
            "url", _url_digest(host_suffix, left(path, col("length"))).alias("digest")
        )
    )


def _url_digest(host: Column, path: Column) -> Column:
    # "#" cannot appear in a URL's host or path, so it is an unambiguous separator.
    return unhex(sha2(concat_ws("#", host, path), 256))


def _digest_prefix(digest: Column) -> Column:
    return substring(digest, 1, PREFIX_BYTES)


def _host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _sorted_int_array(values: list[int]) -> Column:
    return lit(sorted(values)).cast("array<int>")
