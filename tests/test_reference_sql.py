"""Each query against its reference SQL, on the smallest tables and the odd copy."""

import pytest

from clinicflow.plans import queries
from clinicflow.plans.queries_sql import REFERENCE_SQL
from compare import diff, duck


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
@pytest.mark.parametrize("folder", ["smallest", "odd"])
def test_query_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    result = getattr(queries, name)(spark, tables)
    assert diff(result, duck(tables), REFERENCE_SQL[name]) is None
