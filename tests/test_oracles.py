"""Every query with reference SQL equals it on the sf0.01 tables and on the odd tables."""

import os

import pytest

from compare import compare, duck
from wayline.plans import catalog
from wayline.plans.activity_sql import ACTIVITY_SQL
from wayline.plans.mobility_sql import MOBILITY_SQL
from wayline.plans.oracles import ORACLE_SQL

SQL = ORACLE_SQL | ACTIVITY_SQL | MOBILITY_SQL
NAMES = sorted(SQL)


@pytest.fixture(scope="module")
def cons(data_dir):
    roots = {"sf0.01": os.path.join(data_dir, "sf0.01")}
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        roots["odd"] = odd
    return {k: (v, duck(v)) for k, v in roots.items()}


@pytest.mark.parametrize("name", NAMES)
def test_query_equals_reference_sql(spark, cons, name):
    for label, (root, con) in cons.items():
        ok, msg = compare(getattr(catalog, name)(spark, root), con, SQL[name])
        assert ok, f"{label}: {msg}"
