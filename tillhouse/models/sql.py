"""DuckDB reference SQL for the only closed-form model, used to verify its results in tests."""

from __future__ import annotations

DISCOUNT_MARGIN_MODEL = """
    SELECT sub_category, count(*) AS line_count,
        if(count(DISTINCT discount) > 1, regr_intercept(margin, discount), NULL) AS intercept,
        if(count(DISTINCT discount) > 1, regr_slope(margin, discount), NULL) AS slope,
        if(slope < -0.000001, -intercept / slope, NULL) AS break_even_discount
    FROM (SELECT *, profit::DOUBLE / sales::DOUBLE AS margin FROM fact_sales WHERE sales > 0)
    JOIN dim_product USING (product_key)
    WHERE discount IS NOT NULL AND profit IS NOT NULL GROUP BY sub_category"""
