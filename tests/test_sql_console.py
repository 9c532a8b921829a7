"""Tests for the SQL console."""

import pytest
from pyspark.errors import AnalysisException, ParseException

from glyphtide.plans import inputs
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sql.console import SqlConsole
from tests.compare import assert_same_rows, run_duckdb_query, to_tuples

# Valid in both Spark and DuckDB.
PORTABLE_QUERIES = [
    "SELECT label, count(DISTINCT pixel_9) FROM digit_samples GROUP BY 1 HAVING count(*) > 50;",
    "SELECT label, pixel_9 > 8 AS dark, count(*) FROM digit_samples GROUP BY ROLLUP (label, dark)",
    """SELECT a.sample_id FROM digit_samples a
       ANTI JOIN digit_samples b ON a.sample_id = b.sample_id + 7919 AND a.label = b.label""",
    """WITH numbered AS (
         SELECT sample_id, lag(sample_id) OVER (PARTITION BY label ORDER BY sample_id) AS earlier
         FROM digit_samples)
       SELECT * FROM numbered -- a closing comment""",
    """SELECT label FROM digit_samples WHERE pixel_9 > 10
       EXCEPT
       SELECT label FROM digit_samples WHERE label = (SELECT min(label) FROM digit_samples)""",
    """SELECT a.sample_id, b.label FROM digit_samples a
       JOIN digit_samples b ON a.sample_id = b.sample_id + 7919""",
    """SELECT a.sample_id FROM digit_samples a
       SEMI JOIN digit_samples b ON a.sample_id = b.sample_id + 7919 AND a.label = b.label""",
    "SELECT label, pixel_9 > 8 AS dark, count(*) FROM digit_samples GROUP BY CUBE (label, dark)",
    """SELECT sample_id,
              avg(label) OVER (ORDER BY sample_id ROWS BETWEEN 3 PRECEDING AND 1 FOLLOWING)
       FROM digit_samples""",
    "SELECT label FROM digit_samples WHERE pixel_9 > 10 UNION ALL SELECT label FROM digit_samples",
    "SELECT label FROM digit_samples INTERSECT SELECT label % 5 FROM digit_samples",
    """SELECT sample_id FROM digit_samples a
       WHERE EXISTS (SELECT 1 FROM digit_samples b WHERE b.label % 5 = a.label)""",
    """SELECT sample_id, upper('digit ' || CAST(label AS STRING)), floor(sqrt(abs(label))) * 1e0,
              month(DATE '2025-01-31' + label % 10), array_contains(split('1,7', ','), label || '')
       FROM digit_samples WHERE label > -10""",
]


@pytest.fixture
def console(spark, awkward_tables):
    return SqlConsole(inputs.sample_table(spark, awkward_tables))


def test_default_query_returns_counts_sorted_by_label(console):
    labels = [label for label, _ in to_tuples(console.run())]
    assert labels[0] is None and labels[1:] == sorted(labels[1:])


def test_results_are_limited_to_twenty_rows_by_default(console):
    assert console.run("sample").count() == 20
    assert console.run("SELECT * FROM digit_samples", limit=3).count() == 3


@pytest.mark.parametrize("query", PORTABLE_QUERIES, ids=range(len(PORTABLE_QUERIES)))
def test_ad_hoc_queries_match_duckdb_on_full_table(console, awkward_tables, query):
    assert_same_rows(
        console.run(query, limit=None),
        to_tuples(run_duckdb_query(awkward_tables, query)),
    )


def test_parameter_binding_prevents_sql_injection(console):
    # Simulate a SQL injection attempt.
    payload = "'; DROP VIEW digit_samples; --"
    assert to_tuples(console.run("SELECT :text", {"text": payload})) == [(payload,)]


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW digit_samples",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1; DROP VIEW digit_samples",
        "SELECT 1) UNION (SELECT 2",
        "INSERT OVERWRITE DIRECTORY '{out}' USING parquet SELECT 1",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{out}' USING parquet TABLE one",
        "FROM digit_samples INSERT OVERWRITE DIRECTORY '{out}' USING parquet SELECT label",
        "EXECUTE IMMEDIATE 'DROP VIEW digit_samples'",
        "BEGIN DROP VIEW digit_samples; END",
    ],
)
def test_rejects_anything_but_a_single_query_without_side_effects(
    spark, console, tmp_path, statement
):
    with pytest.raises(ParseException):
        console.run(statement.format(out=tmp_path / "out"))
    assert (
        spark.catalog.tableExists("digit_samples") and not (tmp_path / "out").exists()
    )


def test_errors_propagate_to_caller(spark, console, tmp_path):
    with pytest.raises(AnalysisException, match="no_such_column"):
        console.run("SELECT no_such_column FROM digit_samples")
    with pytest.raises(FileNotFoundError):
        SqlConsole(SampleTable(spark, str(tmp_path / "missing"))).run()
