"""DuckDB reference queries that produce the expected results of the purchase jobs."""

_PURCHASED_ITEMS_CTE = """
bought AS (
    SELECT DISTINCT fk_cliente AS customer, fk_fecha_servicio AS day, fk_producto AS item FROM purchases
    WHERE fk_cliente IS NOT NULL AND fk_fecha_servicio IS NOT NULL AND fk_producto IS NOT NULL
)"""

_WINDOW_BASKET_ITEMS_CTE = """
visits AS (
    SELECT customer, day, day - lag(day) OVER (PARTITION BY customer ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer, day FROM bought)
),
openings AS (
    SELECT customer, day, row_number() OVER (ORDER BY customer, day) AS basket
    FROM visits WHERE gap IS NULL OR gap >= 60
),
members AS (
    SELECT basket, item, count(*) AS visits
    FROM openings o JOIN bought b ON b.customer = o.customer AND b.day BETWEEN o.day AND o.day + 60
    GROUP BY ALL
)"""

_LIFETIME_BASKET_ITEMS_CTE = """
members AS (
    SELECT DISTINCT fk_cliente AS basket, fk_producto AS item FROM purchases
    WHERE fk_cliente IS NOT NULL AND fk_producto IS NOT NULL
)"""


def _association_rules_cte(inverse_min_support: int) -> str:
    """Build CTEs for itemsets with support >= ``1 / inverse_min_support`` and their rules with confidence >= 0.4."""
    return f"""
subsets AS (
    SELECT basket, [item] AS items FROM members
    UNION ALL
    SELECT s.basket, list_append(s.items, m.item)
    FROM subsets s JOIN members m ON m.basket = s.basket AND m.item > s.items[-1]
    WHERE list_has_all((SELECT partners FROM frequent_pairs p WHERE p.item = m.item), s.items)
),
sets AS (
    SELECT items, count(*) AS baskets, count(*) / (SELECT n FROM total) AS support FROM subsets
    GROUP BY items HAVING count(*) * {inverse_min_support} >= (SELECT n FROM total)
),
splits AS (
    SELECT *, list_filter(items, lambda item, place: (mask >> (place - 1)) & 1 = 1) AS a,
              list_filter(items, lambda item, place: (mask >> (place - 1)) & 1 = 0) AS c
    FROM (SELECT *, unnest(range(1, (1::BIGINT << len(items)) - 1)) AS mask FROM sets)
),
rules AS (
    SELECT a, c, s.baskets, s.support, s.baskets / l.baskets AS confidence, l.support AS of_a, r.support AS of_c
    FROM splits s JOIN sets l ON l.items = s.a JOIN sets r ON r.items = s.c
    WHERE s.baskets * 5 >= l.baskets * 2
)"""


def _frequent_pairs_cte(inverse_min_support: int) -> str:
    return f"""
total AS (SELECT count(DISTINCT basket) AS n FROM members),
frequent_pairs AS MATERIALIZED (
    SELECT item, list(partner) AS partners FROM (
        SELECT b.item, a.item AS partner FROM members a JOIN members b ON a.basket = b.basket AND a.item < b.item
        GROUP BY ALL HAVING count(*) * {inverse_min_support} >= (SELECT n FROM total)
    ) GROUP BY item
)"""


_WINDOW_RULES_CTE = f"WITH RECURSIVE {_PURCHASED_ITEMS_CTE}, {_WINDOW_BASKET_ITEMS_CTE}, {_frequent_pairs_cte(10**8)}, {_association_rules_cte(10**8)}"

_VISIT_TOTALS_CTE = """
today AS (
    SELECT fk_cliente AS customer, fk_fecha_servicio AS day, coalesce(sum(cantidad_producto), 0)::BIGINT AS quantity,
           array_to_string(list_sort(list(DISTINCT fk_producto)), ',') AS products
    FROM purchases WHERE fk_producto IS NOT NULL GROUP BY ALL
)"""

CUSTOMER_VISITS = f"""
WITH {_PURCHASED_ITEMS_CTE}, {_WINDOW_BASKET_ITEMS_CTE}, {_VISIT_TOTALS_CTE},
ahead AS (
    SELECT v.customer, v.day, v.gap, count(DISTINCT b.day)::INT AS visits_ahead,
           array_to_string(list_sort(list(DISTINCT item)), ',') AS products_ahead
    FROM visits v JOIN bought b ON b.customer = v.customer AND b.day BETWEEN v.day AND v.day + 60 GROUP BY ALL
)
SELECT customer AS fk_cliente, day AS visit_date, products, quantity, gap::INT AS gap_days,
       coalesce(gap < 60, false) AS is_recent, products_ahead, visits_ahead
FROM today JOIN ahead USING (customer, day)
"""

WINDOW_BASKETS = f"""
WITH {_PURCHASED_ITEMS_CTE}, {_WINDOW_BASKET_ITEMS_CTE}
SELECT customer AS fk_cliente, day AS start_date, basket AS basket_id,
       string_agg(item, ',' ORDER BY item) AS products, sum(visits)::BIGINT AS item_count
FROM openings JOIN members USING (basket) GROUP BY ALL
"""

WINDOW_BASKET_VISITS = f"""
WITH {_PURCHASED_ITEMS_CTE}, {_WINDOW_BASKET_ITEMS_CTE}, {_VISIT_TOTALS_CTE}
SELECT o.customer AS fk_cliente, o.day AS start_date, (t.day - o.day)::INT AS days_later, products, quantity
FROM openings o JOIN today t ON t.customer = o.customer AND t.day BETWEEN o.day AND o.day + 60
"""

WINDOW_ITEMSETS = f"""{_WINDOW_RULES_CTE}
SELECT array_to_string(items, ',') AS itemset, len(items)::INT AS set_size, baskets, support FROM sets
"""

WINDOW_BASKET_RULES = f"""{_WINDOW_RULES_CTE}
SELECT array_to_string(a, ',') AS antecedent, array_to_string(c, ',') AS consequent, baskets, support, confidence,
       confidence / of_c AS lift, support - of_a * of_c AS leverage,
       (1 - of_c) / nullif(1 - confidence, 0) AS conviction
FROM rules
"""

LIFETIME_RULES_REPORT = f"""
WITH RECURSIVE {_LIFETIME_BASKET_ITEMS_CTE}, {_frequent_pairs_cte(1000)}, {_association_rules_cte(1000)},
labelled AS (
    SELECT items, list(
        unidad_negocio || '|' || marca_negocio || '|' || nombre_producto || '|' || nombre_subproducto || '|'
        || familia_producto ORDER BY item) AS labels
    FROM (SELECT items, unnest(items) AS item FROM sets) LEFT JOIN products ON pk_producto = item GROUP BY items
)
SELECT array_to_string(a, ',') AS antecedent, array_to_string(c, ',') AS consequent, support, confidence,
       l.labels AS antecedent_labels, r.labels AS consequent_labels
FROM rules JOIN labelled l ON l.items = a JOIN labelled r ON r.items = c
"""

PRODUCT_SUPPORT_REPORT = f"""
WITH {_LIFETIME_BASKET_ITEMS_CTE},
counts AS (SELECT item, count(*) AS baskets, (SELECT count(DISTINCT basket) FROM members) AS n FROM members GROUP BY 1)
SELECT pk_producto, row_number() OVER (ORDER BY baskets DESC, pk_producto) AS place, baskets, baskets / n AS support,
       unidad_negocio, marca_negocio, nombre_producto, nombre_subproducto, familia_producto
FROM counts JOIN products ON pk_producto = item WHERE baskets * 1000 >= n
"""

LIFETIME_BASKET_INCIDENCE = """
WITH cells AS (
    SELECT *, dense_rank() OVER (ORDER BY fk_producto)::INT - 1 AS place FROM purchases
    WHERE fk_cliente IS NOT NULL AND fk_producto IS NOT NULL
)
SELECT fk_cliente, row_number() OVER (ORDER BY fk_cliente) AS basket_id, (SELECT max(place) + 1 FROM cells) AS width,
       list_sort(list(DISTINCT place)) AS positions, coalesce(sum(cantidad_producto), 0)::BIGINT AS quantity
FROM cells GROUP BY fk_cliente
"""

BRAND_PAIR_RULES = f"""
WITH bought AS (
    SELECT DISTINCT o_custkey AS customer, o_orderdate::DATE AS day, p_brand AS item
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND p_brand IS NOT NULL
), {_WINDOW_BASKET_ITEMS_CTE},
singles AS (SELECT item, count(*) AS held, (SELECT count(*) FROM openings) AS n FROM members GROUP BY item),
pairs AS (
    SELECT a.item AS antecedent, c.item AS consequent, count(*) AS baskets
    FROM members a JOIN members c ON a.basket = c.basket AND a.item <> c.item GROUP BY ALL
)
SELECT antecedent, consequent, baskets, baskets / a.n AS support, baskets / a.held AS confidence,
       baskets / a.held / (c.held / c.n) AS lift
FROM pairs JOIN singles a ON a.item = antecedent JOIN singles c ON c.item = consequent
WHERE baskets * 50 >= a.n AND baskets * 5 >= a.held
"""

PRODUCT_KEY_DIFFERENCES = """
SELECT fk_producto AS product_id, 'unknown_product' AS side, count(*) AS lines FROM purchases
WHERE fk_producto NOT IN (SELECT pk_producto FROM products) GROUP BY ALL
UNION ALL
SELECT pk_producto, 'never_sold', 0 FROM products ANTI JOIN purchases ON fk_producto = pk_producto
"""

PRODUCT_TOTALS = """
SELECT fk_producto, count(*) AS lines, count(DISTINCT fk_cliente) AS customers,
       coalesce(sum(cantidad_producto), 0)::BIGINT AS quantity
FROM purchases GROUP BY fk_producto
"""

BUSINESS_UNIT_PURCHASES = f"""
SELECT pk_producto, unidad_negocio, nombre_producto, lines, customers, quantity
FROM products JOIN ({PRODUCT_TOTALS}) ON fk_producto = pk_producto WHERE unidad_negocio IN ('Seguros', 'Alquiler')
"""

DAILY_COUNTS = """
SELECT fk_fecha_servicio AS service_date, count(DISTINCT fk_cliente) AS customers,
       count(DISTINCT fk_producto) AS products, month(fk_fecha_servicio)::INT AS month_number,
       day(fk_fecha_servicio)::INT AS day_of_month, count(*) AS lines
FROM purchases WHERE fk_fecha_servicio IS NOT NULL GROUP BY ALL
"""

CUSTOMER_CROSS_SELL = f"""
WITH RECURSIVE {_LIFETIME_BASKET_ITEMS_CTE}, {_frequent_pairs_cte(1000)}, {_association_rules_cte(1000)},
owned AS (
    SELECT fk_cliente, list(DISTINCT fk_producto) AS products FROM purchases
    WHERE fk_cliente IS NOT NULL AND fk_producto IS NOT NULL GROUP BY 1
),
offers AS (
    SELECT fk_cliente, c[1] AS fk_producto, max(confidence) AS confidence, count(*) AS rule_count
    FROM owned JOIN rules ON list_has_all(products, a) AND NOT list_contains(products, c[1])
    WHERE len(c) = 1 GROUP BY 1, 2
)
SELECT fk_cliente, fk_producto,
       (row_number() OVER (PARTITION BY fk_cliente ORDER BY confidence DESC, fk_producto))::INTEGER AS place,
       confidence, rule_count, nombre_producto
FROM offers LEFT JOIN products ON pk_producto = fk_producto
"""
