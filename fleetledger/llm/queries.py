"""Predefined jobs that run each operator on a full table, replacing large outputs with digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import language, licenses, packing, pii, quality, urls
from fleetledger.llm.decontamination import decontaminate
from fleetledger.llm.extraction import extract_text
from fleetledger.llm.jaccard import near_duplicate_groups
from fleetledger.llm.repeats import remove_duplicate_substrings
from fleetledger.llm.tables import read
from fleetledger.sources.scratch import new_output_path

SITE_RULES = [
    urls.site_rule(urls.BLOCK, "net", "/"),
    urls.site_rule(urls.ALLOW, "example.net", "/en/"),
    urls.site_rule(urls.BLOCK, "example.com", "/de/"),
    urls.site_rule(urls.ALLOW, "org", "/fr/"),
]
DOCUMENT_LIMITS = packing.PackingLimits(
    tokens=1024, segments=64, loss_tokens=1024, fill_from=16
)
CHAT_LIMITS = packing.PackingLimits(tokens=1024, segments=8, loss_tokens=768)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats on duplicate substrings (100+ bytes) and a digest of the kept text."""
    return remove_duplicate_substrings(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS bigint) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "CAST(size(removed) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and flag contaminated documents."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontaminate(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language ID training."""
    return F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out split."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", is_held_out())
    model = language.train(docs.filter("NOT held_out"))
    return language.identify(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the unobfuscated ones."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    redacted = pii.redact(read(spark, data_dir, "documents"))
    return redacted.withColumn(
        "plain", F.expr("filter(pii_spans, s -> NOT s.disguised)")
    ).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(plain, s -> s.kind = '{kind}')) AS bigint) AS n_{kind}"
            for kind in pii.DETECTORS
        ),
        f"sha2({format_spans_sql('plain')}, 256) AS base_sha256",
        f"{format_spans_sql('pii_spans')} AS spans",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the blocklist."""
    verdicts = urls.judge_urls(
        read(spark, data_dir, "pages"), [*SITE_RULES, *urls.BLOCKLIST_RULES]
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_text(read(spark, data_dir, "pages")).selectExpr(
        "page_id",
        "url",
        "text",
        "CAST(length(text) AS bigint) AS n_chars",
        "n_template_blocks",
    )


def _build_quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    return quality.write_ledger(docs, new_output_path(spark, "quality-ledger"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics and its result under the base and current policies."""
    return quality.apply_policy(_build_quality_ledger(spark, data_dir)).select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
        (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        *["kept", "policy_version", "failures"],
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the marginal effect of each quality rule under the base and current policies."""
    policies = [quality.BASE_POLICY, quality.CURRENT_POLICY]
    return quality.compute_rule_ablations(
        _build_quality_ledger(spark, data_dir), policies
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence family match positions and all detected licence labels."""
    families = [notice.label for notice in licenses.LICENSE_FAMILIES]
    family_matches = F.filter("licenses", lambda match: match.label.isin(families))
    scanned = licenses.scan_licenses(read(spark, data_dir, "documents"))
    return scanned.withColumn("base", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS bigint) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def pack_document_segments(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per segment with its position, `input_ids` and checksum."""
    sequences = packing.pack(packing.build_document_examples(docs), DOCUMENT_LIMITS)
    input_ids_sql = "substring(input_ids, int(4 * offset + 1), int(4 * length))"
    return sequences.selectExpr(
        "sequence_id", "input_ids", "inline(pieces)"
    ).selectExpr(
        "example_id AS doc_id",
        "start",
        "length",
        f"crc32({input_ids_sql}) AS ids_crc32",
        "example_tokens AS doc_tokens",
        "sequence_id",
        "offset",
        f"{input_ids_sql} AS input_ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed 1024-token sequences."""
    return pack_document_segments(read(spark, data_dir, "documents")).drop("input_ids")


def packed_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack conversations and return the token, segment and loss token counts of each sequence."""
    examples = packing.build_chat_examples(read(spark, data_dir, "conversations"))
    return packing.pack(examples, CHAT_LIMITS).selectExpr(
        "sequence_id",
        "n_tokens",
        "CAST(size(pieces) AS bigint) AS n_segments",
        "n_loss_tokens",
        "crc32(input_ids) AS ids_crc32",
    )
