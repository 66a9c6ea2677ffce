"""Raw tables kept in the catalog: create, append, reset, view and scan."""

from __future__ import annotations

import datetime as dt
import decimal

from hirelake.runtime import fresh_database
from hirelake.schemas import RAW_APPLICATIONS, RAW_SCHEMAS
from hirelake.sources.catalog import (
    append_query,
    append_rows,
    create_raw_tables,
    create_table_if_absent,
    replace_view,
    reset_table,
    scan_table,
)


def test_raw_tables_in_the_catalog(spark):
    database = fresh_database(spark, "catalog_test")
    names = create_raw_tables(spark, database)
    apps = f"{database}.{RAW_APPLICATIONS}"
    assert apps in names
    assert [f.name for f in scan_table(spark, apps).schema] == RAW_SCHEMAS[RAW_APPLICATIONS].names

    # Literal rows as text are cast to the declared types; NULLs stay NULL.
    append_rows(spark, apps, [
        (20000001, 10000001, "Junior", "2024-01-05", None, 51000, "2024-01-06 02:00:00"),
        (20000002, None, " Senior", "2024-02-01", "2024-01-20", "61500.5", "2024-02-02 02:00:00"),
    ])
    rows = sorted(scan_table(spark, apps).collect(), key=lambda r: r.app_id)
    assert rows[0].applied_date == dt.date(2024, 1, 5) and rows[0].decision_date is None
    assert rows[0].expected_salary == decimal.Decimal("51000")
    assert rows[1].role_level == " Senior" and rows[1].candidate_id is None

    # Creating again keeps the rows; appending a query matches columns by name.
    create_table_if_absent(spark, apps, RAW_SCHEMAS[RAW_APPLICATIONS])
    append_query(scan_table(spark, apps).select(*reversed(scan_table(spark, apps).columns)), apps)
    assert scan_table(spark, apps).count() == 4

    replace_view(spark, f"{database}.decided",
                 f"SELECT app_id FROM {apps} WHERE decision_date IS NOT NULL")
    assert scan_table(spark, f"{database}.decided").count() == 2
    assert reset_table(spark, apps, RAW_SCHEMAS[RAW_APPLICATIONS]).count() == 0
