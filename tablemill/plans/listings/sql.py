"""DuckDB reference queries that compute the expected results of the listing jobs."""

from tablemill.functions.sql import (
    hash_fraction,
    parse_currency,
    assign_train_test_split,
)
from tablemill.plans.listings.columns import (
    DETAIL_SCORE_COLS,
    IMPUTED_COLS,
    NUMERIC_COLS,
    CATEGORICAL_COLS,
)


def _format_each(template: str, columns: list[str], separator: str = ", ") -> str:
    return separator.join(template.format(name) for name in columns)


_PARSED_CTE = f"""
parsed AS (SELECT * REPLACE ({parse_currency("price")} AS price), {assign_train_test_split("listing_id")} AS split FROM listings),
priced AS (SELECT * FROM parsed WHERE price > 0),
kept AS (SELECT * FROM priced WHERE minimum_nights <= 365)"""


def _unpivot_sql(table: str, columns: list[str], data_type: str) -> str:
    select_template = f"SELECT listing_id, split, price, '{{0}}' AS column_name, {{0}}::{data_type} AS x FROM {table}"
    return _format_each(select_template, columns, " UNION ALL ")


_IMPUTED_NUMERIC_EXPRS = ", ".join(
    (
        f"coalesce({name}, (SELECT quantile_disc({name}, 0.5) FROM kept))::DOUBLE AS {name}"
        if name in IMPUTED_COLS
        else f"{name}::DOUBLE AS {name}"
    )
    for name in NUMERIC_COLS
)
CLEAN_LISTINGS = f"""
WITH {_PARSED_CTE}
SELECT listing_id, {_format_each("nullif({0}, '') AS {0}", CATEGORICAL_COLS)}, {_IMPUTED_NUMERIC_EXPRS}, price,
       {_format_each("(kept.{0} IS NULL)::DOUBLE AS {0}_na", IMPUTED_COLS)}
FROM kept
"""

MODEL_ROWS = f"SELECT *, {assign_train_test_split('listing_id')} AS split FROM ({CLEAN_LISTINGS}) WHERE COLUMNS(*) IS NOT NULL"

LISTINGS_WITH_FOLDS = f"WITH {_PARSED_CTE} SELECT *, ({hash_fraction('listing_id')} * 2 ** 32)::BIGINT % 3 AS fold FROM kept"

_NULL_FLAGS_SQL = _format_each(
    "SELECT listing_id, '{0}' AS column_name, {0} IS NULL AS is_null FROM listings",
    ["summary", "price", *CATEGORICAL_COLS, *NUMERIC_COLS],
    " UNION ALL ",
)
LISTINGS_NUMERIC_EXTRACT = f"""
WITH {_PARSED_CTE}, cells AS ({_NULL_FLAGS_SQL}),
remaining AS (SELECT column_name FROM cells GROUP BY 1 HAVING count(*) FILTER (is_null) < 200)
SELECT listing_id, column_name, split, x AS number
FROM ({_unpivot_sql("parsed", ["price", *NUMERIC_COLS], "DOUBLE")}) JOIN remaining USING (column_name)
WHERE listing_id NOT IN (SELECT listing_id FROM cells JOIN remaining USING (column_name) WHERE is_null)
"""

LISTINGS_SUMMARY = f"""
WITH {_PARSED_CTE}
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS deviation, min(x) AS minimum,
       quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.5) AS median, quantile_disc(x, 0.75) AS q3, max(x) AS maximum
FROM ({_unpivot_sql("parsed", ["price", *NUMERIC_COLS], "DOUBLE")}) GROUP BY column_name
"""

LISTING_CATEGORY_COUNTS = f"""
WITH {_PARSED_CTE}
SELECT column_name, x AS category, count(*) AS listings,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x NULLS LAST) AS place
FROM ({_unpivot_sql("parsed", CATEGORICAL_COLS, "VARCHAR")}) GROUP BY column_name, x
"""

LOG_PRICE_HISTOGRAM = f"""
WITH {_PARSED_CTE},
logs AS (SELECT ln(price) AS x, min(ln(price)) OVER () AS lo, max(ln(price)) OVER () AS hi FROM priced),
counts AS (SELECT if(x = hi, 99, floor(100 * (x - lo) / (hi - lo))) AS bin, count(*) AS n FROM logs GROUP BY 1),
bins AS (SELECT unnest(range(100))::INT AS bin, * FROM (SELECT DISTINCT lo, hi FROM logs))
SELECT bins.bin, lo + bins.bin * (hi - lo) / 100 AS lower_edge, lo + (bins.bin + 1) * (hi - lo) / 100 AS upper_edge,
       coalesce(n, 0) AS listings
FROM bins LEFT JOIN counts USING (bin)
"""

PRICE_HEAT_GRID = f"""
WITH {_PARSED_CTE}
SELECT floor(latitude * 256)::BIGINT AS cell_y, floor(longitude * 256)::BIGINT AS cell_x, count(*) AS listings,
       sum(price / 600) AS weight, avg(price) AS mean_price
FROM priced WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

LISTING_CORRELATIONS = f"""
WITH {_PARSED_CTE}, cells AS ({_unpivot_sql("kept", ["price", *NUMERIC_COLS], "DOUBLE")})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS pair_count,
       nullif(corr(a.x, b.x), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.listing_id = b.listing_id AND a.column_name < b.column_name GROUP BY 1, 2
"""

_PREDICTORS = [
    *CATEGORICAL_COLS,
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "minimum_nights",
    "number_of_reviews",
]
PRICE_PREDICTIVE_POWER = f"""
WITH {_PARSED_CTE}, cells AS ({_unpivot_sql("priced", _PREDICTORS, "VARCHAR")}),
medians AS (SELECT column_name, x, median(price) AS guess FROM cells WHERE split = 'train' GROUP BY 1, 2),
test AS (SELECT *, (SELECT median(price) FROM priced WHERE split = 'train') AS overall FROM cells WHERE split = 'test'),
errors AS (
    SELECT t.column_name, avg(abs(price - coalesce(guess, overall))) AS mae, avg(abs(price - overall)) AS baseline_mae
    FROM test t LEFT JOIN medians m ON m.column_name = t.column_name AND m.x IS NOT DISTINCT FROM t.x GROUP BY 1
)
SELECT *, if(baseline_mae = 0, 0, greatest(0, 1 - mae / baseline_mae)) AS score FROM errors
"""

NEIGHBOURHOOD_TARGET_ENCODING = f"""
WITH {_PARSED_CTE}
SELECT listing_id, split, count(*) FILTER (split = 'train') OVER same AS train_rows,
       coalesce(avg(price) FILTER (split = 'train') OVER same, avg(price) FILTER (split = 'train') OVER ()) AS encoded
FROM priced WINDOW same AS (PARTITION BY neighbourhood_cleansed)
"""

PRICE_BASELINES = f"""
WITH complete AS ({MODEL_ROWS}),
guesses AS (
    SELECT unnest(['mean', 'median']) AS strategy, unnest([avg(price), median(price)]) AS prediction
    FROM complete WHERE split = 'train'
)
SELECT strategy, prediction, count(price) AS test_rows, sqrt(avg((price - prediction) ** 2)) AS rmse,
       avg((price - prediction) ** 2) AS mse, avg(abs(price - prediction)) AS mae,
       1 - avg((price - prediction) ** 2) / nullif(var_pop(price), 0) AS r2,
       (prediction - avg(price)) ** 2 AS explained_variance
FROM guesses LEFT JOIN complete ON split = 'test' GROUP BY 1, 2
"""

LISTINGS_VERSIONED_TABLE = """
SELECT table_version, nullif(neighbourhood_cleansed, '') AS neighbourhood, count(*) AS listings,
       coalesce(sum(number_of_reviews), 0)::BIGINT AS reviews, table_version = 2 AS is_latest
FROM (SELECT unnest([0, 1, 2]) AS table_version, * FROM listings)
WHERE table_version < 2 OR host_is_superhost = 't' GROUP BY 1, 2
"""

LISTING_FEATURES_OVERWRITE = f"""
SELECT listing_id, {_format_each("{0}::DOUBLE AS {0}", [name for name in NUMERIC_COLS if name not in DETAIL_SCORE_COLS])},
       {_format_each("NULL::DOUBLE AS {0}", DETAIL_SCORE_COLS)},
       ({_format_each("listings.{0}::DOUBLE", DETAIL_SCORE_COLS, " + ")}) / 6 AS average_review_score
FROM listings WHERE minimum_nights <= 365
"""

PRICE_EXTERNAL_MODEL_SCORING = f"""
SELECT listing_id, {_format_each("{0}::DOUBLE AS {0}", ["accommodates", "bathrooms", "bedrooms", "minimum_nights"])},
       CASE WHEN bathrooms + accommodates + bedrooms + minimum_nights IS NOT NULL THEN (
           CASE WHEN accommodates <= 2 THEN 95 WHEN bathrooms <= 1.5 THEN 180 ELSE 310 END
           + CASE WHEN bedrooms > 1 THEN 260 WHEN minimum_nights < 30 THEN 125 ELSE 105 END
       ) / 2 END AS prediction
FROM listings
"""

PROPERTY_TYPE_OVERVIEW = f"""
WITH {_PARSED_CTE}
SELECT property_type, count(*) AS listings, avg(price / accommodates) FILTER (accommodates > 0) AS price_per_guest
FROM priced GROUP BY 1
"""

PRICIEST_NEIGHBOURHOODS = f"""
WITH {_PARSED_CTE}
SELECT neighbourhood_cleansed AS neighbourhood, min(price) AS minimum, quantile_disc(price, 0.25) AS q1,
       quantile_disc(price, 0.5) AS median, quantile_disc(price, 0.75) AS q3, max(price) AS maximum
FROM priced WHERE neighbourhood IS NOT NULL GROUP BY 1 ORDER BY median DESC, neighbourhood LIMIT 10
"""

REVIEW_SCORES_SIDE_BY_SIDE = f"""
SELECT statistic, {_format_each("max(x) FILTER (column_name = '{0}') AS {0}", DETAIL_SCORE_COLS)}
FROM ({LISTINGS_SUMMARY}) UNPIVOT INCLUDE NULLS (x FOR statistic IN (COLUMNS(* EXCLUDE column_name))) GROUP BY 1
"""
