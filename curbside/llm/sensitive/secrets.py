"""Incremental secret scanning across all file versions, with a ledger of completed scans.

The ledger is an append-only Parquet directory. Each row holds a content hash, the rule versions run
on that content, and their findings. Scan status and findings share a row, so an interrupted run
cannot mark content as scanned while losing its findings.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    element_at,
    flatten,
    inline,
    lit,
    sha2,
    size,
    struct,
    to_json,
    transform,
    unhex,
    xxhash64,
)

from curbside.functions.names import column_named
from curbside.llm.batches import chunk_slices, parent_indices
from curbside.llm.columns import text_or_empty, unique_column_name
from curbside.llm.sensitive.secret_rules import DEFAULT_RULES, SecretRule
from curbside.llm.sensitive.spans import SPANS_TYPE, rows_matching, spans_to_arrow
from curbside.operators.joins import WEIGHT, key_weight, skew_aware_join
from curbside.workspace import resolve_hadoop_path, materialize, stored_result

LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {SPANS_TYPE}"


@stored_result
def scan_for_secrets(
    versions: DataFrame,
    ledger: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_column: str = "text",
) -> DataFrame:
    """Drop the text column and add ``secrets``, the matched spans sorted by start, then rule order.

    Each row is one file version, identified by its other columns (e.g. path, commit or id). Texts
    are deduplicated by SHA-256, and only (content, rule version) pairs missing from the ``ledger``
    directory are scanned. A new commit therefore triggers a scan of only its new content, and
    editing a rule reruns only that rule.

    Null and empty texts have no secrets, and long texts are not truncated. Duplicate rows each get
    their findings. An existing ``secrets`` column is overwritten; other columns pass through,
    including nulls. Empty input produces empty output.
    """
    if len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Each rule needs a kind of its own")
    spark = versions.sparkSession
    blob_column = unique_column_name(versions, "blob")
    content_hash = unhex(sha2(text_or_empty(text_column), 256))
    metadata_columns = map(column_named, versions.drop(text_column).columns)
    metadata_hash = xxhash64(to_json(struct(*metadata_columns))).alias("place")

    hashed_df = materialize(
        versions.withColumn(blob_column, content_hash).drop(text_column)
    )
    by_content = hashed_df.select(
        col(blob_column).alias("blob"), metadata_hash
    ).groupBy("blob")
    blobs_df = materialize(by_content.agg(F.min("place").alias("place"), key_weight()))

    pending_df = _find_pending_scans(blobs_df, read_ledger(spark, ledger), rules)
    if not pending_df.isEmpty():
        # Joining on `place` selects one row per blob and salts the join key to spread out hot keys.
        texts_df = versions.select(
            content_hash.alias("blob"),
            metadata_hash,
            text_or_empty(text_column).alias("text"),
        )
        to_scan_df = texts_df.join(pending_df, ["blob", "place"]).drop("place")
        to_scan_df.mapInArrow(
            partial(_scan_batches, rules=rules), LEDGER_SCHEMA
        ).write.parquet(ledger, "append")

    findings_df = _get_current_findings(read_ledger(spark, ledger), rules)
    findings_df = blobs_df.join(findings_df, "blob").select(
        col("blob").alias(blob_column), "secrets", WEIGHT
    )
    joined_df = skew_aware_join(
        hashed_df.drop("secrets"), materialize(findings_df), [blob_column], "left"
    )
    return joined_df.drop(blob_column).withColumn(
        "secrets", coalesce("secrets", array())
    )


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Read the ledger, creating an empty directory if it does not exist.

    Each finding's ``kind`` is the version of the rule that matched. Secret values are never stored.
    """
    filesystem, path = resolve_hadoop_path(spark, ledger)
    filesystem.mkdirs(path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def _find_pending_scans(
    blobs_df: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return ``blob``, ``place`` and pending ``rule_versions`` for each blob that needs a scan."""
    scanned_df = ledger.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    pending_versions = array_except(_versions(rules), coalesce("seen", array()))
    pending_df = blobs_df.join(scanned_df, "blob", "left").select(
        "blob", "place", pending_versions.alias("rule_versions")
    )
    return materialize(pending_df.filter(size("rule_versions") > 0))


def _scan_batches(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_slice in chunk_slices(pc.binary_length(batch["text"]).to_numpy()):
            chunk = batch[chunk_slice]
            pending_versions = pc.list_flatten(chunk["rule_versions"])
            parent_rows = parent_indices(
                chunk["rule_versions"].value_lengths().to_numpy()
            )
            findings = [[] for _ in range(len(chunk))]
            for rule in rules:
                rows = parent_rows[np.asarray(pc.equal(pending_versions, rule.version))]
                for row in rows[rows_matching(chunk["text"].take(rows), rule.pattern)]:
                    spans = rule.find(chunk["text"][row].as_py())
                    findings[row] += [
                        span._replace(kind=rule.version) for span in spans
                    ]
            scanned = chunk.select(["blob", "rule_versions"])
            yield scanned.append_column("findings", spans_to_arrow(findings))


def _get_current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``secrets`` per ``blob`` for the given rules, deduplicated across repeated scans."""
    rule_position = array_position(_versions(rules), col("kind")).cast("int")
    findings_df = ledger.select("blob", inline("findings")).withColumn(
        "rule_no", rule_position
    )
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def to_span(finding: Column) -> Column:
        kind = element_at(kinds, finding["rule_no"])
        return struct(kind, finding["start"], finding["end"])

    sorted_findings = array_sort(collect_set(struct("start", "rule_no", "end")))
    secrets = transform(sorted_findings, to_span).cast(SPANS_TYPE).alias("secrets")
    return findings_df.filter(col("rule_no") > 0).groupBy("blob").agg(secrets)


def _versions(rules: Sequence[SecretRule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")
