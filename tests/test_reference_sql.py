"""Every query with reference SQL returns the same rows as DuckDB running it."""

import pytest

from compare import compare, duck
from paths import folder
from vitalspark.plans import catalog
from vitalspark.plans.oracles import reference_sql

SQL = reference_sql()
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections():
    return {f: duck(folder(f)) for f in FOLDERS}


@pytest.mark.parametrize("data", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, connections, name, data):
    df = getattr(catalog, name)(spark, folder(data))
    problems = compare(df, connections[data], SQL[name])
    assert not problems, "\n".join(problems)


def test_every_sql_names_a_query():
    assert all(hasattr(catalog, name) for name in SQL)
