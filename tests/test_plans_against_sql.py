"""Test that every built-in query with a reference SQL statement returns the same rows as it."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from polycaption.plans import (
    corpus,
    files,
    languages,
    profile,
    scores,
    shards,
    similarity,
    translation,
)
from tests.support import assert_matches_sql, data_dir

MODULES = (files, shards, languages, translation, corpus, scores, profile, similarity)

CASES = {
    name: (query, statement)
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and (statement := getattr(module, f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir):
    """Run the selected comparisons four at a time, since running them serially leaves cores idle."""
    folders = {"generated": data_dir("sf0.01"), "odd": odd_dir}

    def compare(name, dataset):
        query, statement = CASES[name]
        assert_matches_sql(query(spark, folders[dataset]), folders[dataset], statement)

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    selected = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_sql_statement_has_matching_query():
    names = {
        name for module in MODULES for name in vars(module) if name.endswith("_SQL")
    }
    assert names == {f"{name.upper()}_SQL" for name in CASES}
