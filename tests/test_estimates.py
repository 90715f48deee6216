"""Tests that sketch-based estimates match exact results within their documented error bounds."""

import bisect
import itertools
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from patronmart import ShopTables
from patronmart.estimates.distributions import approx_heavy_keys, approx_spend_quantiles
from patronmart.estimates.reach import (
    approx_audience_overlap,
    approx_buyer_counts,
    estimate_buyers_between,
)
from patronmart.functions.dates import month_start
from patronmart.sinks.snapshot import SnapshotTable
from tests.comparison import query
from tests.shops import day, line

CATEGORY_LINES = """
    bought JOIN (SELECT DISTINCT goods, category_medium FROM goods_work) USING (goods)
    WHERE category_medium IS NOT NULL
"""


@pytest.fixture(params=["large", "messy", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_estimates_buyers_by_month_trailing_year_and_custom_range(
    spark, folder, tmp_path
):
    sql = "SELECT order_month, category_medium, list(customer) FROM {} GROUP BY ALL"
    customers_by_group = {
        (m, c): codes for m, c, codes in query(folder, sql.format(CATEGORY_LINES))
    }

    def get_expected_buyers(category: str, start: date, end: date):
        customer_lists = [
            codes
            for (m, c), codes in customers_by_group.items()
            if c == category and start <= m <= end
        ]
        return pytest.approx(len(set().union(*customer_lists)), rel=0.05, abs=2)

    rows = approx_buyer_counts(spark, folder, target=str(tmp_path)).collect()
    assert sorted(row[:2] for row in rows) == sorted(customers_by_group)
    for month, category, line_count, buyers, buyers_12m in rows:
        assert line_count == len(customers_by_group[month, category])
        assert buyers == get_expected_buyers(category, month, month)
        assert buyers_12m == get_expected_buyers(
            category, month_start(month, -11), month
        )

    date_range = date(2017, 6, 1), date(2019, 8, 1)
    sketches_df = SnapshotTable(spark, f"{tmp_path}/buyer_summaries").read()
    for category, buyers in estimate_buyers_between(sketches_df, *date_range).collect():
        assert buyers == get_expected_buyers(category, *date_range)


def test_estimates_audience_overlap_for_all_category_pairs(spark, folder):
    sql = f"SELECT category_medium, list(customer) FROM {CATEGORY_LINES} GROUP BY ALL"
    audiences = {category: set(customers) for category, customers in query(folder, sql)}
    rows = approx_audience_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == list(
        itertools.combinations(sorted(audiences), 2)
    )
    for a, b, union_estimate, intersection_estimate in rows:
        union_size = len(audiences[a] | audiences[b])
        assert abs(union_estimate - union_size) <= max(2, 0.04 * union_size)
        assert abs(intersection_estimate - len(audiences[a] & audiences[b])) <= max(
            2, 0.04 * union_size
        )
        assert 0 <= intersection_estimate <= union_estimate


def test_estimates_overlap_when_audiences_exceed_sketch_capacity(spark, shop):
    goods = [{"goods": name, "category_medium": name} for name in "ab"]
    lines = [line(day(0), goods="a", id=0), line(day(0), goods="b", id=150_000)]
    base_tables = ShopTables.from_folder(
        spark, shop(order_lines=lines, goods_work=goods)
    )
    customer_col = F.explode(
        F.sequence("id", F.col("id") + 199_999).cast("array<string>")
    )
    tables = ShopTables.from_frames(
        order_lines=base_tables.order_lines.withColumn("customer", customer_col),
        goods_work=base_tables.goods_work,
    )
    [row] = approx_audience_overlap(spark, tables).collect()
    assert row[2:] == pytest.approx((350_000, 50_000), abs=0.04 * 350_000)


def test_spend_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """
        SELECT order_month, list(spend ORDER BY spend)
        FROM (
            SELECT order_month, customer, coalesce(sum(value), 0) AS spend FROM bought GROUP BY ALL
        )
        GROUP BY ALL
    """
    spends_by_month = dict(query(folder, sql))
    rows = approx_spend_quantiles(spark, folder).collect()
    expected_keys = itertools.product(sorted(spends_by_month), (25, 50, 75, 90, 99))
    assert sorted(row[:2] for row in rows) == list(expected_keys)
    for month, pct, buyers, spend in rows:
        spends = spends_by_month[month]
        assert buyers == len(spends) and spend in spends
        assert bisect.bisect_left(spends, spend) <= buyers * (pct + 0.5) / 100 + 1
        assert bisect.bisect_right(spends, spend) >= buyers * (pct - 0.5) / 100 - 1


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, folder):
    rows = approx_heavy_keys(spark, folder).collect()
    for dimension in ("customer", "goods"):
        counts = dict(
            query(folder, f"SELECT {dimension}, count(*) FROM order_lines GROUP BY ALL")
        )
        counts.pop(None, None)
        total_lines = sum(counts.values())
        estimates = {
            row.code: row.estimated_lines for row in rows if row.dimension == dimension
        }
        assert {code for code, n in counts.items() if n >= 0.01 * total_lines} <= set(
            estimates
        )
        for code, estimate in estimates.items():
            assert counts[code] >= 0.005 * total_lines
            assert abs(estimate - counts[code]) <= math.ceil(0.0025 * total_lines)
