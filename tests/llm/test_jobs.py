"""Run every built-in corpus job and the full pipeline on empty and all-null tables."""

import inspect

import pytest

import corpus_pipeline
from sluiceway.llm import jobs
from tests.support import add_parquet_file

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def is_job(value) -> bool:
    parameters = (
        inspect.signature(value).parameters.values()
        if inspect.isfunction(value)
        else ()
    )
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "nulls"])
def null_tables(request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tables")
    for name, schema in TABLES.items():
        add_parquet_file(data_dir / f"{name}.parquet", schema, [{}] * request.param)
    return str(data_dir), request.param


@pytest.mark.parametrize(
    "job",
    [*filter(is_job, vars(jobs).values()), corpus_pipeline.run],
    ids=lambda f: f.__name__,
)
def test_jobs_preserve_row_count_and_pipeline_drops_null_rows(
    result_of, null_tables, job
):
    data_dir, row_count = null_tables
    assert len(result_of(job, data_dir)) == (
        0 if job is corpus_pipeline.run else row_count
    )
