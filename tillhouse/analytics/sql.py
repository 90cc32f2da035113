"""What the reports return, in DuckDB's SQL. The tests compare each report with its statement.

The statements take the direct route, such as pairing every request with every line, which the
reports themselves avoid.
"""

from __future__ import annotations

from tillhouse.functions.sql import DISCOUNT_BAND, VALID_LINES, safe_divide

DATED = "fact_sales JOIN dim_date USING (date_key)"
WITH_PRODUCT = "JOIN dim_product USING (product_key)"
_WITH_PLACE = "JOIN dim_location USING (location_key)"
_WITH_CUSTOMER = "JOIN dim_customer USING (customer_key)"

_SALES = "sum(sales) AS total_sales"
_PROFIT = "sum(profit) AS total_profit"
ORDERS = "count(DISTINCT order_id) AS order_count"
MONEY = f"{_SALES}, {_PROFIT}"
MARGIN = f"{safe_divide('sum(profit)', 'sum(sales)')} AS profit_margin"
KPIS = f"""{ORDERS}, {MONEY}, sum(quantity)::BIGINT AS total_quantity,
    avg(discount) AS avg_discount, {MARGIN}"""


def _rank(order: str, per: str = "NULL") -> str:
    return f"(row_number() OVER (PARTITION BY {per} ORDER BY {order}))::INT"


def _period_kpis_sql(requests: str) -> str:
    within = "FILTER (full_date >= start_date)"
    growth = safe_divide(
        "100 * (total_sales - prior_period_sales)", "prior_period_sales"
    )
    return f"""
        SELECT request_id, sum(sales) {within} AS total_sales, sum(profit) {within} AS total_profit,
            (sum(quantity) {within})::BIGINT AS total_quantity,
            count(DISTINCT order_id) {within} AS order_count,
            sum(sales) FILTER (full_date < start_date) AS prior_period_sales,
            {growth} AS sales_growth_pct
        FROM {requests} LEFT JOIN (FROM {DATED}) ON start_date <= end_date
            AND full_date BETWEEN start_date - (end_date - start_date + 1)::INT AND end_date
        GROUP BY request_id"""


def _top_products_sql(requests: str, label: str) -> str:
    order = """sum(profit) DESC NULLS LAST, product_name NULLS FIRST, sold.category NULLS FIRST,
        sub_category NULLS FIRST"""
    return f"""
        SELECT {label}, {_rank(order, label)} AS profit_rank, product_name, sold.category,
            sub_category, {_PROFIT}, {_SALES}
        FROM {requests} AS asked JOIN (FROM fact_sales {WITH_PRODUCT}) AS sold
            ON asked.category IS NULL OR asked.category = sold.category
        GROUP BY {label}, top_n, product_name, sold.category, sub_category
        QUALIFY profit_rank <= top_n"""


MONTHLY_SALES_KPI = f"""
    SELECT year_number, month_number, month_name, {KPIS}
    FROM {DATED} GROUP BY ALL ORDER BY 1, 2, 3"""

CUSTOMER_PROFITABILITY = f"""
    SELECT customer_key, customer_name, segment, {ORDERS}, {MONEY}, {MARGIN}
    FROM fact_sales {_WITH_CUSTOMER} GROUP BY ALL"""

SALES_KPIS_BY_PERIOD = f"""
    WITH period (request_id, start_date, end_date) AS (
        VALUES (1, DATE '2016-01-01', DATE '2016-12-31'))
    SELECT * EXCLUDE (request_id) FROM ({_period_kpis_sql("period")})"""

PERIOD_KPIS_FOR_REQUESTS = _period_kpis_sql("kpi_requests")

ROLLING_SALES_KPI = f"""
    SELECT trading.full_date, {MONEY}, {ORDERS}, count(DISTINCT customer_key) AS customer_count
    FROM (SELECT DISTINCT full_date FROM dim_date) AS trading
    LEFT JOIN (FROM {DATED}) AS sold
        ON sold.full_date BETWEEN trading.full_date - 29 AND trading.full_date
    GROUP BY trading.full_date"""

YEARLY_SALES_GROWTH = f"""
    SELECT year_number, {MONEY}, lag(sum(sales)) OVER (ORDER BY year_number) AS prior_year_sales,
        {safe_divide("100 * (total_sales - prior_year_sales)", "prior_year_sales")} AS sales_growth_pct
    FROM {DATED} GROUP BY year_number ORDER BY year_number"""

QUARTERLY_SALES_TREND = f"""
    SELECT year_number, quarter_number, {MONEY} FROM {DATED} GROUP BY ALL ORDER BY 1, 2"""

CATEGORY_PROFIT_HEALTH = f"""
    SELECT category, {MONEY}, if(total_profit < 0, 'Loss-making',
        if({safe_divide("total_profit", "total_sales")} < 0.1, 'Low margin', 'Healthy margin')
    ) AS profit_health
    FROM fact_sales {WITH_PRODUCT} GROUP BY category
    ORDER BY total_profit DESC NULLS LAST, category NULLS FIRST"""

WEAKEST_SUB_CATEGORIES = f"""
    SELECT {_rank("sum(profit) NULLS FIRST, sub_category NULLS FIRST")} AS loss_rank,
        sub_category, {_PROFIT}
    FROM fact_sales {WITH_PRODUCT} GROUP BY sub_category ORDER BY loss_rank LIMIT 5"""

_ABOVE_MEAN_PROFIT = (
    "sum(profit) * count(sum(profit)) OVER () > sum(sum(profit)) OVER ()"
)

CATEGORIES_ABOVE_AVERAGE_PROFIT = f"""
    SELECT category, {_PROFIT} FROM fact_sales {WITH_PRODUCT} GROUP BY category
    QUALIFY {_ABOVE_MEAN_PROFIT} ORDER BY total_profit DESC, category NULLS FIRST"""

PROFIT_DRILLDOWN = f"""
    SELECT (2 - grouping(category) - grouping(sub_category))::INT AS product_level,
        (2 - grouping(region) - grouping(state))::INT AS place_level,
        category, sub_category, region, state, count(*) AS line_count, {ORDERS}, {MONEY}, {MARGIN}
    FROM fact_sales {WITH_PRODUCT} {_WITH_PLACE}
    GROUP BY ROLLUP (category, sub_category), ROLLUP (region, state) HAVING count(*) > 0"""

YEARLY_PROFIT_BRIDGE = f"""
    WITH years AS (
        SELECT sub_category, year_number, {MONEY} FROM {DATED} {WITH_PRODUCT} GROUP BY ALL)
    SELECT later.*, earlier.total_sales AS prior_sales, earlier.total_profit AS prior_profit,
        later.total_profit - prior_profit AS profit_change,
        (later.total_sales - prior_sales) * {safe_divide("prior_profit", "prior_sales")} AS volume_effect,
        profit_change - volume_effect AS margin_effect
    FROM years AS later JOIN years AS earlier ON earlier.year_number = later.year_number - 1
        AND earlier.sub_category IS NOT DISTINCT FROM later.sub_category"""

TOP_PRODUCTS_BY_PROFIT = f"""
    WITH scopes (scope, top_n, category) AS (
        VALUES ('all', 5, NULL), ('Technology', 5, 'Technology'))
    {_top_products_sql("scopes", "scope")}"""

TOP_PRODUCTS_FOR_REQUESTS = _top_products_sql("kpi_requests", "request_id")

PRODUCTS_ABOVE_AVERAGE_SALES = f"""
    WITH sold AS (FROM fact_sales {WITH_PRODUCT} WHERE sales IS NOT NULL)
    SELECT product_name, {_SALES} FROM sold GROUP BY product_name
    QUALIFY total_sales * (SELECT count(DISTINCT product_key) FROM sold) > sum(total_sales) OVER ()
    ORDER BY total_sales DESC, product_name NULLS FIRST"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT category, product_name, {_SALES},
        {_rank("sum(sales) DESC NULLS LAST, product_name NULLS FIRST", "category")} AS sales_rank
    FROM fact_sales {WITH_PRODUCT} GROUP BY category, product_name
    QUALIFY sales_rank <= 3 ORDER BY category NULLS FIRST, sales_rank"""

_BY_MARGIN = (
    "round(profit_margin::DECIMAL(38, 12), 6) DESC NULLS LAST, product_name NULLS FIRST"
)
BEST_MARGIN_PRODUCT_PER_CATEGORY = f"""
    SELECT category, product_name, {_PROFIT}, {_SALES}, {MARGIN}
    FROM fact_sales {WITH_PRODUCT} GROUP BY category, product_name
    QUALIFY {_rank(_BY_MARGIN, "category")} = 1
    ORDER BY profit_margin DESC NULLS LAST, category NULLS FIRST"""

PRODUCTS_BOUGHT_TOGETHER = """
    WITH bought AS (
        SELECT order_id, product_key, sum(profit) AS profit,
            count(*) OVER (PARTITION BY product_key) AS orders
        FROM fact_sales GROUP BY order_id, product_key)
    SELECT a.product_key AS product_key_a, b.product_key AS product_key_b, count(*) AS pair_orders,
        count(*) * (SELECT count(DISTINCT order_id) FROM bought) / (a.orders * b.orders) AS lift,
        list_sum([sum(a.profit), sum(b.profit)]) AS pair_profit
    FROM bought AS a JOIN bought AS b ON a.order_id = b.order_id AND a.product_key < b.product_key
    GROUP BY a.product_key, b.product_key, a.orders, b.orders HAVING pair_orders >= 3"""

_STATES = f"(SELECT state, {MONEY} FROM fact_sales {_WITH_PLACE} GROUP BY state)"
_BY_SALES = "total_sales DESC NULLS LAST, state NULLS FIRST"
_RANKED_STATES = (
    f"(SELECT {_rank(_BY_SALES)} AS sales_rank, state, total_sales FROM {_STATES})"
)
_IS_WEAK = "total_sales > 50000 AND total_profit < 5000"

HIGH_SALES_LOW_PROFIT_STATES = (
    f"SELECT * FROM {_STATES} WHERE {_IS_WEAK} ORDER BY {_BY_SALES}"
)

STATE_SALES_GAPS = f"""
    SELECT own.state, own.sales_rank, own.total_sales, above.total_sales AS next_highest_sales,
        own.total_sales - above.total_sales AS gap_to_next_highest
    FROM {_RANKED_STATES} AS own
    LEFT JOIN {_RANKED_STATES} AS above ON above.sales_rank + 1 = own.sales_rank
    ORDER BY own.sales_rank"""

_ALL_SALES = "sum(total_sales) OVER ()"
TOP_STATES_SALES_SHARE = f"""
    SELECT *, {safe_divide("total_sales", _ALL_SALES)} AS sales_share,
        {safe_divide("sum(total_sales) OVER (ORDER BY sales_rank)", _ALL_SALES)} AS cumulative_share
    FROM {_RANKED_STATES} ORDER BY sales_rank LIMIT 2"""

DISCOUNT_BAND_PROFIT = f"""
    SELECT {DISCOUNT_BAND} AS discount_band, count(*) AS line_count, {MONEY}
    FROM fact_sales GROUP BY ALL ORDER BY total_profit NULLS FIRST, discount_band"""

DISCOUNT_PROFIT_CORRELATION = """
    SELECT count(*) AS line_count,
        if(count(DISTINCT discount) > 1 AND count(DISTINCT profit) > 1,
            corr(discount, profit), NULL) AS correlation
    FROM fact_sales WHERE discount IS NOT NULL AND profit IS NOT NULL"""

HEAVY_DISCOUNT_LOSS = f"""
    SELECT count(*) AS line_count, {MONEY} FROM fact_sales WHERE discount >= 0.5"""

DISCOUNT_CAP_RECOVERY = f"""
    SELECT sub_category, count(*) AS line_count, {MONEY},
        coalesce(sum(sales / (1 - discount) * 0.8 - sales) FILTER (discount < 1), 0)
            AS recoverable_sales,
        total_profit + recoverable_sales AS profit_at_cap,
        count(*) FILTER (discount >= 1 OR sales IS NULL) AS unpriced_lines
    FROM fact_sales {WITH_PRODUCT} WHERE discount > 0.20
    GROUP BY sub_category"""

LOSS_STATE_DISCOUNT_AUDIT = f"""
    WITH sold AS (
        SELECT *, {DISCOUNT_BAND} AS discount_band,
            sum(sales) OVER (PARTITION BY state) AS total_sales,
            sum(profit) OVER (PARTITION BY state) AS total_profit,
            coalesce({_IS_WEAK}, false) AS is_weak
        FROM fact_sales {WITH_PRODUCT} {_WITH_PLACE}),
    weak AS (
        SELECT state, sub_category, discount_band, count(*) AS line_count, {MONEY}, {MARGIN}
        FROM sold WHERE is_weak GROUP BY ALL),
    rest AS (SELECT sub_category, discount_band, {MARGIN} FROM sold WHERE NOT is_weak GROUP BY ALL)
    SELECT weak.*, rest.profit_margin AS other_states_margin
    FROM weak LEFT JOIN rest ON rest.discount_band = weak.discount_band
        AND rest.sub_category IS NOT DISTINCT FROM weak.sub_category"""

SEGMENT_SALE_SIZE = f"""
    SELECT segment, avg(sales) AS avg_sale_per_line, {_PROFIT}
    FROM fact_sales {_WITH_CUSTOMER} GROUP BY ALL
    ORDER BY total_profit DESC NULLS LAST, segment NULLS FIRST"""

SEGMENTS_ABOVE_AVERAGE_PROFIT = f"""
    SELECT segment, {_PROFIT}, avg(sum(profit)) OVER () AS avg_across_segments
    FROM fact_sales {_WITH_CUSTOMER} GROUP BY segment QUALIFY {_ABOVE_MEAN_PROFIT}"""

_BUYERS = f"(SELECT customer_key, {ORDERS}, {MONEY} FROM fact_sales GROUP BY ALL)"

REPEAT_VS_ONE_TIME_CUSTOMERS = f"""
    SELECT if(order_count = 1, 'One-time customer', 'Repeat customer') AS customer_type,
        count(*) AS customer_count,
        count(*) / (SELECT count(DISTINCT customer_key) FROM fact_sales) AS customer_share,
        avg(total_sales) AS avg_sales_per_customer, avg(total_profit) AS avg_profit_per_customer
    FROM {_BUYERS} GROUP BY customer_type"""

_THEN_BY_CUSTOMER = "DESC NULLS LAST, customer_name NULLS FIRST, customer_key"

TOP_CUSTOMERS_BY_PROFIT = f"""
    SELECT {_rank(f"total_profit {_THEN_BY_CUSTOMER}")} AS profit_rank, *
    FROM ({CUSTOMER_PROFITABILITY}) ORDER BY profit_rank LIMIT 10"""

TOP_CUSTOMERS_BY_SALES = f"""
    SELECT {_rank(f"total_sales {_THEN_BY_CUSTOMER}")} AS sales_rank, customer_key, customer_name,
        segment, total_sales
    FROM ({CUSTOMER_PROFITABILITY}) ORDER BY sales_rank LIMIT 3"""

CUSTOMERS_ABOVE_AVERAGE_SALES = f"""
    SELECT DISTINCT customer_name, segment
    FROM (FROM {_BUYERS} QUALIFY total_sales * count(total_sales) OVER () > {_ALL_SALES})
    {_WITH_CUSTOMER}"""

CUSTOMER_COHORT_RETENTION = f"""
    WITH sold AS (
        SELECT *, date_trunc('month', min(full_date) OVER (PARTITION BY customer_key))::DATE
            AS cohort_month
        FROM {DATED}),
    cohorts AS (
        SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM sold GROUP BY ALL)
    SELECT cohort_month, date_diff('month', cohort_month, full_date)::INT AS months_since,
        cohort_size, count(DISTINCT customer_key) AS active_customers,
        active_customers / cohort_size AS retention_rate, {MONEY}
    FROM sold JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_SALES_CONCENTRATION = f"""
    SELECT *, row_number() OVER by_sales AS sales_rank,
        sum(total_sales) OVER by_sales AS cumulative_sales,
        {safe_divide("cumulative_sales", _ALL_SALES)} AS cumulative_share
    FROM (SELECT customer_key, coalesce(sum(sales), 0) AS total_sales FROM fact_sales GROUP BY ALL)
    WINDOW by_sales AS (ORDER BY total_sales DESC, customer_key)"""

SHIP_MODE_PERFORMANCE = f"""
    SELECT ship_mode, count(*) AS line_count, avg(discount) AS avg_discount, {_PROFIT}
    FROM fact_sales JOIN dim_ship_mode USING (ship_mode_key) GROUP BY ALL
    ORDER BY total_profit DESC NULLS LAST, ship_mode"""

SHIPPING_DELAY_BY_MODE = f"""
    SELECT ship_mode, region, count(*) AS line_count, avg(delay) AS avg_days,
        list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_days,
        list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_days,
        max(delay) AS max_days, {MARGIN}
    FROM (SELECT *, (ship_date - order_date)::INT AS delay FROM {VALID_LINES})
    WHERE delay IS NOT NULL GROUP BY ship_mode, region"""
