"""Every query with reference SQL returns exactly the same rows as that SQL."""

import inspect

import pytest

from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, tables_folder
from watchgrain.plans.catalog import QUERIES

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-tables"))


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_on_supplied_tables(spark, name):
    folder = tables_folder("sf0.001")
    assert_matches_sql(QUERIES[name](spark, folder), SQL_BY_QUERY[name], folder)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_on_edge_case_tables_with_shuffle_joins(
    spark, odd_folder, like_a_cluster, name
):
    assert_matches_sql(QUERIES[name](spark, odd_folder), SQL_BY_QUERY[name], odd_folder)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"hosted_model_genres"}))
def test_on_empty_tables(spark, empty_folder, name):
    if name == "learned_keyword_genre":
        with pytest.raises(ValueError, match="no examples"):
            QUERIES[name](spark, empty_folder)
    elif name in SQL_BY_QUERY:
        assert_matches_sql(
            QUERIES[name](spark, empty_folder), SQL_BY_QUERY[name], empty_folder
        )
    else:
        assert QUERIES[name](spark, empty_folder).collect() == []
