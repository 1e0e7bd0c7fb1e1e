from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import isnotnull, lit

from riskloom.llm import jobs
from riskloom.llm.__main__ import main
from riskloom.llm.scratch import SHUFFLE_CLEANUP, temporary_tables
from riskloom.llm.substrings import remove_repeated_substrings
from riskloom.statements import get_job_sql
from tests.llm.corpora import make_text_df
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_sorted_rows,
    get_sample_dir,
)


def test_temporary_tables_deletes_files_and_restores_session_config(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP)
    with temporary_tables(spark) as materialize:
        data_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert data_file.exists()
    assert (
        not data_file.exists() and spark.conf.get(SHUFFLE_CLEANUP) == original_setting
    )


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_groups, jobs.repeated_passages, jobs.nearest_vectors]
)
def test_job_matches_reference_sql(spark, job):
    data_dir = get_sample_dir("sf0.01")
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(get_job_sql(job)).to_arrow_table()
    assert_same_rows(job(spark, data_dir).toArrow(), expected)


def test_cli_writes_job_output(spark, folder):
    main(["secret_spans", "--data", get_sample_dir("sf0.001"), "--output", folder])
    assert spark.read.parquet(folder).count() == 200


@pytest.mark.parametrize(
    "job", [jobs.secret_spans, jobs.document_languages, jobs.quality_scores]
)
def test_scoring_prunes_columns_and_runs_udf_once_without_shuffle(spark, job):
    result_df = job(spark, get_sample_dir("sf0.001"))
    plan = get_physical_plan(result_df.filter(isnotnull(result_df.columns[-1])))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The corrupted text is synthetic test data.
    docs = make_text_df(spark, [(1, "")]).withColumn(
        "text", lit(b"a \xff b").cast("string")
    )
    assert to_sorted_rows(remove_repeated_substrings(docs).select("kept_text")) == [
        ("a \ufffd b",)
    ]
