"""Run every catalog query on sample, edge-case and empty tables, and compare with its reference SQL if it has one."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, started_ahead, write_tables
from tillstream.plans.catalog import all_queries
from tillstream.plans.statements import has_sql_file
from tillstream.sources.scratch import materialize

QUERIES = all_queries()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def with_plan_check(write):
    """Wrap a writer method to check the plan first, since materialized results do most of their work at write time."""

    def wrapper(writer, *args, **options):
        assert_scalable(writer._df)
        write(writer, *args, **options)

    return wrapper


@pytest.fixture(scope="module")
def checks(request, spark, sample_data, odd_data, tmp_path_factory):
    data_dirs = {
        "sample": str(sample_data / "sf0.001"),
        "odd": odd_data,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_query(name, data):
        query = QUERIES[name]
        result = query(spark, data_dirs[data])
        assert_scalable(result)
        return (
            assert_matches_sql(result, query, data_dirs[data])
            if has_sql_file(query)
            else len(result.collect())
        )

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "save"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        with started_ahead(request, check_query) as futures:
            yield futures


def test_plan_check_covers_intermediate_writes(spark, checks):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
