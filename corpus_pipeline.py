"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing the
benchmark. All stages but the last return the retained documents with the input schema. Each stage's
output is materialized before the next reads it, so losing an executor only reruns its active tasks.

The first stage drops texts that are null or contain no letters, and the second drops duplicate
rows. Rows with a null id are never treated as duplicates. Every stage accepts all of these inputs,
and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import language
from fleetledger.llm.decontamination import decontaminate
from fleetledger.llm.jaccard import drop_near_duplicates
from fleetledger.llm.pii import redact
from fleetledger.llm.queries import pack_document_segments, is_held_out
from fleetledger.llm.tables import read
from fleetledger.sources.scratch import Scratch, materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and keep confidently classified ones."""
    predictions = language.identify(
        _wrap_rows(docs), language.train(docs.filter(~is_held_out()))
    )
    is_known = F.col("lang_pred") != language.UNDETERMINED
    return predictions.filter(is_known & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(
        "row.*"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove long benchmark passages from the rest."""
    checked_docs = decontaminate(_wrap_rows(docs), read(spark, sf_dir, "benchmark"))
    return _replace_text(checked_docs.filter("NOT contaminated"), "clean_text")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII addresses and numbers, even if obfuscated, with masks such as `[EMAIL]`."""
    return _replace_text(redact(_wrap_rows(docs)), "redacted_text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each segment with its position and ids."""
    return pack_document_segments(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed sequence segments."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.hold(stage(spark, docs, sf_dir))
        return materialize(packing_stage(spark, docs, sf_dir), "packed-corpus")


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in `row` to avoid name collisions with operator output."""
    return docs.select("text", F.struct("*").alias("row"))


def _replace_text(wrapped_docs: DataFrame, text_col: str) -> DataFrame:
    """Unwrap `row`, replacing `text` with `text_col` and setting `n_chars` to its length."""
    row = F.col("row").withField("text", F.col(text_col))
    row = row.withField("n_chars", F.length(text_col).cast("bigint"))
    return wrapped_docs.select(row.alias("row")).select("row.*")
