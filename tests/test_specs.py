"""Test that every job with an exact result matches its SQL specification."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from statmill.jobs import JOBS
from statmill.sources.inputs import SCHEMAS, input_path
from statmill.specs import has_spec
from tests.comparison import assert_matches_spec, assert_same_table, run_spec

JOBS_WITH_SPECS = [name for name in JOBS if has_spec(name)]

# Only these jobs may return no rows on the small sample, so they also run on the medium sample.
SPARSE_RESULT_JOBS = [
    "renamed_files",
    "duplicate_files",
    "file_lineage_groups",
    "series_successors",
    "source_outages",
]

RAW_FIELDS = ["series_id", "year", "period", "value", "footnote_codes"]
NULLABLE_COLUMNS = {
    "observations": RAW_FIELDS,
    "observation_updates": RAW_FIELDS,
    "series_catalog": [
        "sector_code",
        "measure_code",
        "duration_code",
        "country_code",
        "end_year",
    ],
    "code_lists": ["parent_code"],
    "listing_pages": ["http_status", "html"],
    "downloads": ["http_status", "content"],
    "api_responses": ["http_status", "body"],
    "queue_messages": ["object_key"],
}
TABLES_ALLOWING_DUPLICATES = [
    "observations",
    "observation_updates",
    "downloads",
    "api_responses",
    "queue_messages",
]


@pytest.fixture(scope="module")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Write the sample tables in random row order with injected nulls and duplicates.

    In tables that allow duplicates, copies of a few rows make up a third of the table.
    """
    output_dir = str(tmp_path_factory.mktemp("rough"))
    rng = np.random.default_rng(3)
    for name in SCHEMAS:
        table = pq.read_table(input_path(small_dir, name))
        for column in NULLABLE_COLUMNS.get(name, []):
            values_with_nulls = pc.if_else(
                rng.random(len(table)) < 0.02, None, table[column]
            )
            table = table.set_column(
                table.schema.get_field_index(column), column, values_with_nulls
            )
        if name in TABLES_ALLOWING_DUPLICATES:
            duplicate_indices = rng.choice(
                rng.integers(len(table), size=4), len(table) // 2
            )
            table = pa.concat_tables([table, table.take(duplicate_indices)])
        pq.write_table(
            table.take(rng.permutation(len(table))), input_path(output_dir, name)
        )
    return output_dir


@pytest.fixture(scope="module")
def checks(request, spark, rough_dir):
    """Check the selected jobs concurrently and yield their futures by job name.

    Running one job at a time would leave most cores idle.
    """

    def check_job(name: str) -> None:
        result = JOBS[name](spark, rough_dir)
        expected = run_spec(name, rough_dir)
        assert expected.num_rows or name in SPARSE_RESULT_JOBS
        assert_same_table(result.toArrow(), expected)
        plan = result._jdf.queryExecution().executedPlan().toString()
        for forbidden_operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert forbidden_operator not in plan

    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(check_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SPECS)
def test_job_matches_sql_spec(checks, name):
    checks[name].result()


@pytest.mark.parametrize("name", SPARSE_RESULT_JOBS)
def test_sparse_result_job_matches_spec_on_medium_sample(spark, medium_dir, name):
    result = JOBS[name](spark, medium_dir)
    assert not result.isEmpty()
    assert_matches_spec(result, name, medium_dir)
