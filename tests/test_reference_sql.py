"""Every query with a reference SQL statement returns exactly what the statement returns."""

import pytest

from supportlens.plans import reference_sql, reference_sql_names
from supportlens.plans.registry import QUERIES
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    assert_same(QUERIES[name](spark, root), duck(root), reference_sql(name), f"{name}@{folder}")
