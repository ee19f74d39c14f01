"""Every query that has a SQL statement returns what the statement returns.

The statements run in DuckDB over the same Parquet tables; rows are compared
as multisets. The odd-rows tables (nulls, repeated rows and keys, dirty
text) are used, since they exercise the most rules.
"""

from __future__ import annotations

import pytest

from fleetlens.operators import reference_sql, reference_sql_names
from fleetlens.plans import catalog, export, inventory, links, streams
from tests.compare import diff, duckdb_frame

#: Queries whose job function is named differently from the query.
RENAMED = {"current_link_state": streams.current_link_state_stream}
MODULES = (inventory, links, catalog, export, streams)


def job_for(name):
    if name in RENAMED:
        return RENAMED[name]
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_statement(spark, odd_dir, name):
    result = job_for(name)(spark, odd_dir)
    message = diff(result, duckdb_frame(odd_dir, reference_sql(name)))
    assert message is None, message
