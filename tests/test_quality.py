"""Landing-area, quality and legacy-parsing views against their DuckDB statements."""

from __future__ import annotations

import pytest

from compare import assert_same
from views import data_dir, duck
from revlens.plans import quality as Q

CASES = [
    (Q.run_file_inventory, Q.FILE_INVENTORY_SQL),
    (Q.run_partition_coverage, Q.PARTITION_COVERAGE_SQL),
    (Q.run_seller_day_coverage_summary, Q.SELLER_DAY_COVERAGE_SUMMARY_SQL),
    (Q.run_header_audit, Q.HEADER_AUDIT_SQL),
    (Q.run_detect_currency, Q.DETECT_CURRENCY_SQL),
    (Q.run_late_deliveries, Q.LATE_DELIVERIES_SQL),
    (Q.run_validate_auction_files, Q.VALIDATE_AUCTION_FILES_SQL),
    (Q.run_redelivery_changes, Q.REDELIVERY_CHANGES_SQL),
    (Q.run_quarantine_bad_lines, Q.QUARANTINE_BAD_LINES_SQL),
    (Q.run_parse_legacy_logs, Q.PARSE_LEGACY_LOGS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, run, sql, scale):
    root = data_dir(scale)
    assert_same(run(spark, root), duck(root), sql)
