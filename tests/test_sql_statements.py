"""Jobs against independent DuckDB statements of their results, on the smallest tables and on the odd copy."""

import pytest

from salesmart.plans import jobs
from salesmart.plans.oracle import ORACLE_SQL
from tests.support import diff_multisets, duck, spark_rows

JOB_FOR = {
    "dedupe_sale_lines": jobs.dedupe_sale_lines,
    "dimension_first_rows": jobs.dimension_first_rows,
    "dimension_key_violations": jobs.dimension_key_violations,
    "strip_dimension_text": jobs.strip_dimension_text,
    "canonicalize_labels": jobs.canonicalize_labels,
    "parse_order_dates": jobs.parse_order_dates,
    "impute_revenue": jobs.impute_revenue,
    "repair_quantity": jobs.repair_quantity,
    "line_margin": jobs.line_margin,
    "revenue_iqr_fence": jobs.revenue_iqr_fence,
    "revenue_z_scores": jobs.revenue_z_scores,
    "flag_outliers": jobs.flag_outliers_job,
    "repair_counts": jobs.repair_counts,
    "join_dimensions": jobs.join_dimensions,
    "fill_unknown_members": jobs.fill_unknown_members,
    "orphan_audit": jobs.orphan_audit,
    "date_bounds": jobs.date_bounds,
    "order_id_collisions": jobs.order_id_collisions,
    "dedupe_normalised_lines": jobs.dedupe_normalised_lines,
    "load_file_audit": jobs.load_file_audit,
    "revenue_restatements": jobs.revenue_restatements_job,
    "profile_nulls": jobs.profile_nulls,
    "profile_duplicates": jobs.profile_duplicates,
    "rfm_metrics": jobs.rfm_metrics,
    "abc_classes": jobs.abc_classes,
    "inject_duplicates": jobs.inject_duplicates,
    "inject_nulls": jobs.inject_nulls,
    "inject_bad_values": jobs.inject_bad_values,
    "sample_by_period": jobs.sample_by_period,
    "clean_sales_mart": jobs.clean_sales_mart,
    "client_retention": jobs.client_retention_job,
    "rfm_scores": jobs.rfm_scores,
    "rfm_segments": jobs.rfm_segments,
    "segment_client_counts": jobs.segment_client_counts,
    "abc_revenue_summary": jobs.abc_revenue_summary,
    "distinct_members": jobs.distinct_members,
    "period_presets": jobs.period_presets_job,
    "kpi_totals": jobs.kpi_totals_job,
    "kpi_period_comparison": jobs.kpi_period_comparison,
    "opening_view_kpis": jobs.opening_view_kpis,
    "revenue_by_region": jobs.revenue_by_region,
    "revenue_by_category": jobs.revenue_by_category,
    "region_category_matrix": jobs.region_category_matrix,
    "outlier_points": jobs.outlier_points,
    "filtered_fact": jobs.filtered_fact,
    "product_revenue_breakdown": jobs.product_revenue_breakdown,
    "star_measures": jobs.star_measures_job,
    "date_dimension": jobs.date_dimension,
    "dashboard_report": jobs.dashboard_report,
    "client_dimension": jobs.client_dimension,
    "product_dimension": jobs.product_dimension,
    "cleaning_quality_report": jobs.cleaning_quality_report,
    "suspicious_deal_review": jobs.suspicious_deal_review,
    "upload_issues": jobs.upload_issues,
    "cross_sell_pairs": jobs.cross_sell_pairs,
    "revenue_change_drivers": jobs.revenue_change_drivers,
}

ODD_SUBSET = ["dedupe_sale_lines", "parse_order_dates", "join_dimensions", "flag_outliers", "load_file_audit",
              "revenue_restatements", "rfm_metrics", "abc_classes", "order_id_collisions", "rfm_segments", "kpi_period_comparison", "client_retention",
              "suspicious_deal_review", "upload_issues", "cross_sell_pairs", "revenue_change_drivers"]


def test_every_statement_has_a_job():
    assert set(ORACLE_SQL) == set(JOB_FOR)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_smallest_tables(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    want = duck(folder).execute(ORACLE_SQL[name]).fetchall()
    got = spark_rows(JOB_FOR[name](spark, folder))
    assert not diff_multisets(got, want)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_odd_tables(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    want = duck(folder).execute(ORACLE_SQL[name]).fetchall()
    got = spark_rows(JOB_FOR[name](spark, folder))
    assert not diff_multisets(got, want)
