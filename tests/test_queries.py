"""Each report against its plain SQL statement, on small and on odd tables."""

import os

import pytest

from plantload.plans import catalog, plain_sql
from tests.frames import assert_same, duck

NAMES = sorted(
    n.lower()
    for n in dir(plain_sql)
    if n.isupper() and not n.startswith("_") and callable(getattr(catalog, n.lower(), None))
)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", NAMES)
def test_report_equals_sql(spark, tables, name):
    path, con = tables
    assert_same(getattr(catalog, name)(spark, path), con, getattr(plain_sql, name.upper()))
