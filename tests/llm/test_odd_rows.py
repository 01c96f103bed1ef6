"""Contract tests for all operators: empty tables, nulls, duplicate rows and column collisions."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetledger.jobs import get_module_jobs
from fleetledger.llm import language, queries
from fleetledger.llm.decontamination import decontaminate
from fleetledger.llm.extraction import extract_text
from fleetledger.llm.licenses import scan_licenses
from fleetledger.llm.pii import redact
from fleetledger.llm.quality import evaluate_rules
from fleetledger.llm.tables import SCHEMAS
from fleetledger.llm.urls import BLOCKLIST_RULES, judge_urls
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, write_tables

JOBS = list(get_module_jobs(queries).values())

ROW_WISE_TRANSFORMS = {
    "decontaminate": lambda df: decontaminate(
        df, df.selectExpr("1 item_id", "'one' text")
    ),
    "identify": lambda df: language.identify(df, language.train(df)),
    "redact": redact,
    "judge_urls": lambda df: judge_urls(df, BLOCKLIST_RULES),
    "extract_text": lambda df: extract_text(df.withColumn("text", F.lit(0))),
    "evaluate_rules": evaluate_rules,
    "scan_licenses": scan_licenses,
}


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_all_null_rows_produce_output(spark, tmp_path, job):
    assert job(
        spark, write_tables(tmp_path, **dict.fromkeys(SCHEMAS, [{}, {}]))
    ).collect()


@pytest.mark.parametrize("name", ROW_WISE_TRANSFORMS)
def test_preserves_duplicate_rows_and_overwrites_colliding_columns(spark, name):
    input_columns = {
        "url": F.col("text"),
        "html": F.col("text"),
        "lang": F.lit("en"),
        "a.b": F.lit(5),
    }
    input_df = (
        create_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "one")])
        .withColumns(input_columns)
        .coalesce(1)
    )
    baseline_df = ROW_WISE_TRANSFORMS[name](input_df)
    colliding_columns = {
        column.upper(): F.lit(-1)
        for column in baseline_df.columns
        if column not in input_df.columns
    }
    result_df = ROW_WISE_TRANSFORMS[name](
        input_df.union(input_df).withColumns(colliding_columns)
    )
    assert result_df.columns == baseline_df.columns
    actual = result_df.drop("score").collect()
    assert sorted(actual, key=repr) == sorted(
        baseline_df.drop("score").collect() * 2, key=repr
    )
