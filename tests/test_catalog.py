from pathlib import Path

import onblocks
from onblocks.catalog import QUERIES

PARTIAL_STATEMENTS = {"shared_views", "late_shares", "distinct_data_lines"}


def test_every_query_has_one_line_docstring():
    assert [
        name
        for name, query in QUERIES.items()
        if len((query.__doc__ or "").splitlines()) != 1
    ] == []


def test_no_orphaned_sql_files():
    sql_names = {file.stem for file in Path(onblocks.__file__).parent.rglob("*.sql")}
    assert sql_names - set(QUERIES) == PARTIAL_STATEMENTS
