"""DuckDB reference queries that produce the expected results of the retail jobs."""

_DATED_LINES_CTE = """
dated AS (
    SELECT *, CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
                   THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')::DATE END AS sale_date
    FROM retail_lines
)"""

DAILY_QUANTITY = f"""
WITH {_DATED_LINES_CTE}
SELECT sale_date, sum(quantity)::BIGINT AS quantity,
       row_number() OVER (ORDER BY sum(quantity) DESC NULLS LAST, sale_date NULLS LAST) AS place
FROM dated GROUP BY sale_date
"""

_REVENUE_SQL = f"""
WITH {_DATED_LINES_CTE}
SELECT sale_date, count(*) AS lines, sum(quantity::BIGINT * list_price)::BIGINT AS revenue
FROM dated JOIN stock_prices USING (stock_code)
"""
CHEAP_ITEM_REVENUE = f"{_REVENUE_SQL} WHERE list_price < 10 GROUP BY sale_date"
SKEWED_DAILY_REVENUE = f"{_REVENUE_SQL} GROUP BY sale_date"

MONTHLY_TOP_PRODUCTS = f"""
WITH {_DATED_LINES_CTE},
sold AS (
    SELECT strftime(sale_date, '%Y%m')::INT AS invoice_month, stock_code, sum(quantity)::BIGINT AS quantity FROM dated
    WHERE sale_date IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT invoice_month, (row_number() OVER (PARTITION BY invoice_month ORDER BY quantity DESC, stock_code))::INT AS place,
       stock_code, quantity
FROM sold QUALIFY place <= 3
"""

_MONTH_PIVOT_EXPRS = ", ".join(
    f"(sum(quantity) FILTER (month(sale_date) = {m}))::BIGINT AS m{m:02d}"
    for m in range(1, 13)
)
COUNTRY_MONTH_PIVOT = f"""
WITH {_DATED_LINES_CTE}
SELECT country, year(sale_date)::INT AS invoice_year, {_MONTH_PIVOT_EXPRS} FROM dated WHERE sale_date IS NOT NULL GROUP BY 1, 2
"""


def _column_profile_sql(col_name: str, data_type: str) -> str:
    range_expr = f"length({col_name})" if data_type == "string" else col_name
    return f"""
SELECT '{col_name}' AS column_name, '{data_type}' AS data_type, count(*) - count({col_name}) AS null_count,
       count(DISTINCT {col_name}) AS distinct_estimate, min({range_expr})::DOUBLE AS minimum, max({range_expr})::DOUBLE AS maximum,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({col_name}) AS n FROM retail_lines GROUP BY {col_name})) AS top_count
FROM retail_lines"""


_COLUMN_TYPES = {"quantity": "int", "unit_price": "double", "customer_id": "bigint"}
_COLUMN_TYPES |= dict.fromkeys(
    ["invoice_no", "stock_code", "description", "invoice_date", "country"], "string"
)
PROFILE_WITHOUT_TOP_VALUE = " UNION ALL ".join(
    _column_profile_sql(*field) for field in _COLUMN_TYPES.items()
)

RETAIL_EXTERNAL_FORMATS = """
SELECT unnest(['csv', 'json', 'parquet', 'orc']) AS file_format, * FROM (
    SELECT nullif(country, '') AS country, count(*) AS lines, count(nullif(description, '')) AS described,
           coalesce(sum(length(description)), 0)::BIGINT AS description_length,
           coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM retail_lines GROUP BY 1
)
"""

SALES_CALENDAR = f"""
WITH {_DATED_LINES_CTE},
calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date FROM dated
)
SELECT sale_date, month(sale_date)::INT AS month, day(sale_date)::INT AS day_of_month,
       isodow(sale_date)::INT - 1 AS weekday, count(invoice_date) AS lines,
       coalesce(sum(quantity), 0)::BIGINT AS quantity
FROM calendar LEFT JOIN dated USING (sale_date) GROUP BY sale_date
"""

COUNTRY_REVENUE_SHARES = """
SELECT country, coalesce(sum(if(invoice_no LIKE 'C%', 0, quantity * unit_price)), 0) AS invoiced,
       coalesce(sum(if(invoice_no LIKE 'C%', -(quantity * unit_price), 0)), 0) AS credited,
       (invoiced - credited) / (SELECT sum(quantity * unit_price) FROM retail_lines) AS net_share
FROM retail_lines GROUP BY country
"""

LAPSED_BUYERS = f"""
WITH {_DATED_LINES_CTE}
SELECT customer_id FROM dated WHERE customer_id IS NOT NULL GROUP BY 1 HAVING year(max(sale_date)) < 2024
"""
