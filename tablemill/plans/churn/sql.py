"""DuckDB reference queries that compute the expected results of the churn jobs."""

from tablemill.functions.sql import (
    NULL_PLACEHOLDERS,
    parse_decimal,
    hash_fraction,
    assign_train_test_split,
    nullify_placeholders,
)

_TOTAL_CHARGES_EXPR = parse_decimal("total_charges")
_LABELLED_CTE = (
    "labelled AS (SELECT * FROM churn_accounts WHERE churn IN ('Yes', 'No'))"
)


def latest_updates_sql(condition: str = "true") -> str:
    """Build a query for the latest update per account among those matching ``condition``."""
    return f"""
SELECT * FROM account_updates WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND {condition}
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1"""


COMPLETE_ACCOUNTS = f"""
SELECT * FROM (
    SELECT customer_id, churn, {hash_fraction("customer_id")} AS draw, senior_citizen::DOUBLE AS senior_citizen,
           tenure::DOUBLE AS tenure, monthly_charges, {_TOTAL_CHARGES_EXPR} AS total_charges
    FROM churn_accounts
) WHERE senior_citizen + tenure + monthly_charges + total_charges IS NOT NULL
"""

CHURN_MISSING_REPORT = f"""
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM churn_accounts) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) - count(x) AS null_count, count(*) FILTER (x IN {NULL_PLACEHOLDERS}) AS placeholder_count,
       null_count + placeholder_count AS missing_count, missing_count / count(*) AS missing_share,
       missing_count * 5 >= count(*) * 3 AS too_sparse
FROM cells GROUP BY column_name
"""

CHURN_SPLIT_SHARES = f"""
WITH drawn AS (SELECT gender, {hash_fraction("customer_id")} AS draw FROM churn_accounts),
placed AS (
    SELECT gender, unnest(['original', if(draw < 0.8, 'train', if(draw < 0.9, 'validate', 'test'))]) AS dataset
    FROM drawn
)
SELECT dataset, gender, count(*) AS accounts,
       floor(10000 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) + 0.5) / 100 AS percentage
FROM placed GROUP BY 1, 2
"""

CHURN_CATEGORY_ENCODING = f"""
WITH accounts AS (
    SELECT customer_id, tenure, {nullify_placeholders("contract")} AS kind,
           {nullify_placeholders("payment_method")} AS payment
    FROM churn_accounts
),
kinds AS (SELECT kind, rank() OVER (ORDER BY kind) - 1 AS alpha FROM accounts WHERE kind IS NOT NULL GROUP BY 1),
payments AS (
    SELECT payment, rank() OVER (ORDER BY count(*) DESC, payment) - 1 AS code
    FROM accounts WHERE payment IS NOT NULL GROUP BY 1
),
coded AS (
    SELECT *, (SELECT count(*) FROM payments) AS n
    FROM accounts LEFT JOIN kinds USING (kind) LEFT JOIN payments USING (payment)
)
SELECT customer_id, alpha::INT AS contract_alpha,
       CASE kind WHEN 'Month-to-month' THEN 1 WHEN 'One year' THEN 2 WHEN 'Two year' THEN 3 END AS contract_ordinal,
       coalesce(code, n)::INT AS payment_code,
       list_transform(range(n + 1), lambda place: (place = coalesce(code, n))::INT) AS payment_one_hot,
       CASE WHEN tenure >= 48 THEN 2 WHEN tenure >= 24 THEN 1 WHEN tenure >= 0 THEN 0 END AS tenure_bin,
       ['<2y', '2-4y', '>4y'][tenure_bin + 1] AS tenure_label
FROM coded
"""

CHURN_ROBUST_SCALE_MODE_IMPUTE = f"""
WITH accounts AS (
    SELECT customer_id, {assign_train_test_split("customer_id")} AS split, monthly_charges AS charge,
           {nullify_placeholders("payment_method")} AS payment
    FROM churn_accounts
),
train AS (SELECT * FROM accounts WHERE split = 'train'),
learned AS (
    SELECT *, (SELECT quantile_disc(charge, 0.75) - quantile_disc(charge, 0.25) FROM train) AS spread,
           (SELECT payment FROM train WHERE payment IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual
    FROM accounts
)
SELECT customer_id, split, if(spread = 0, charge * 0, charge / spread) AS monthly_scaled,
       coalesce(payment, usual) AS payment_filled, payment IS NULL AS was_missing
FROM learned
"""

_SCALED_COLS = ["senior", "tenure", "total_charges"]
_TRAIN_WINDOW_CLAUSE = "FILTER (split = 'train') OVER ()"
SCALED_NUMERIC_FEATURES = f"""
WITH accounts AS (
    SELECT customer_id, {assign_train_test_split("customer_id")} AS split, coalesce(senior_citizen = 1, false)::INT AS senior,
           tenure, {_TOTAL_CHARGES_EXPR} AS total_charges
    FROM churn_accounts
),
filled AS (
    SELECT customer_id, split, {", ".join(f"coalesce({x}, avg({x}) {_TRAIN_WINDOW_CLAUSE}) AS {x}" for x in _SCALED_COLS)} FROM accounts
)
SELECT customer_id, split, {", ".join(f"{x} / stddev_samp({x}) {_TRAIN_WINDOW_CLAUSE} AS {x}_scaled" for x in _SCALED_COLS)} FROM filled
"""

CHURN_FEATURE_TABLE = """
SELECT customer_id, gender, internet_service,
       CASE WHEN tenure BETWEEN 0 AND 25 THEN 'short' WHEN tenure BETWEEN 26 AND 50 THEN 'mid'
            WHEN tenure BETWEEN 51 AND 75 THEN 'long' ELSE 'invalid' END AS tenure_group,
       tenure AS earlier_tenure, false AS has_tenure
FROM churn_accounts
"""

CHURN_FEATURE_UPSERT = f"""
WITH updates AS ({latest_updates_sql("NOT is_deleted")})
SELECT customer_id, gender, u.tenure, u.monthly_charges, u.contract, changed_at,
       if(a.customer_id IS NULL, 'inserted', 'updated') AS outcome
FROM updates u LEFT JOIN churn_accounts a USING (customer_id)
UNION ALL
SELECT customer_id, gender, tenure, monthly_charges, contract, NULL, 'kept'
FROM churn_accounts ANTI JOIN updates USING (customer_id)
"""

FEATURE_KEY_VIOLATIONS = """
SELECT customer_id, changed_at,
       CASE WHEN customer_id IS NULL OR changed_at IS NULL THEN 'null_key'
            WHEN count(DISTINCT update_id) > 1 THEN 'conflict' ELSE 'repeat' END AS problem,
       count(*) AS row_count, count(DISTINCT update_id) AS updates
FROM account_updates GROUP BY 1, 2 HAVING problem = 'null_key' OR row_count > 1
"""

FEATURE_CHANGE_FEED = f"""
WITH o AS (SELECT * FROM ({latest_updates_sql("changed_at <= TIMESTAMP '2024-04-01'")}) WHERE NOT is_deleted),
     n AS (SELECT * FROM ({latest_updates_sql("changed_at <= TIMESTAMP '2024-06-01'")}) WHERE NOT is_deleted)
SELECT customer_id, if(o.update_id IS NULL, 'insert', if(n.update_id IS NULL, 'delete', 'update')) AS change_type,
       o.monthly_charges AS old_monthly_charges, n.monthly_charges AS new_monthly_charges,
       o.contract AS old_contract, n.contract AS new_contract
FROM o FULL JOIN n USING (customer_id)
WHERE change_type <> 'update' OR o.monthly_charges IS DISTINCT FROM n.monthly_charges
   OR o.contract IS DISTINCT FROM n.contract
"""

CHURN_POINT_IN_TIME_LOOKUP = f"""
WITH {_LABELLED_CTE},
held AS (
    SELECT u.* FROM account_updates u JOIN labelled l ON l.customer_id = u.customer_id AND changed_at <= observed_at
    QUALIFY row_number() OVER (PARTITION BY u.customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT l.customer_id, churn, observed_at, changed_at AS feature_time,
       h.tenure, h.monthly_charges, h.total_charges, h.contract
FROM labelled l LEFT JOIN held h ON h.customer_id = l.customer_id AND NOT is_deleted
"""

CHURN_ON_DEMAND_FEATURES = f"""
SELECT customer_id, a.customer_id IS NOT NULL AS found, tenure::DOUBLE AS tenure, {_TOTAL_CHARGES_EXPR} AS total_charges,
       {_TOTAL_CHARGES_EXPR} / nullif(tenure, 0) AS average_charge
FROM (SELECT DISTINCT customer_id FROM account_updates WHERE customer_id IS NOT NULL)
LEFT JOIN churn_accounts a USING (customer_id)
"""

CHURN_BASELINE_METRICS = f"""
WITH {_LABELLED_CTE},
answers AS (
    SELECT internet_service, churn = 'Yes' AS actual, unnest(['always_no', 'monthly_contract']) AS predictor,
           unnest([false, coalesce(contract = 'Month-to-month', false)]) AS said
    FROM labelled
),
counts AS (
    SELECT predictor, internet_service, count(*) FILTER (actual AND said) AS tp,
           count(*) FILTER (NOT actual AND said) AS fp, count(*) FILTER (actual AND NOT said) AS fn,
           count(*) FILTER (NOT actual AND NOT said) AS tn
    FROM answers GROUP BY 1, 2
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fp, 1) AS precision_yes,
       tp / greatest(tp + fn, 1) AS recall_yes, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_yes
FROM counts
"""

CHURN_RANKING_METRICS = f"""
WITH {_LABELLED_CTE},
scores AS (
    SELECT churn = 'Yes' AS positive, unnest(['monthly_charges', 'tenure', 'total_charges']) AS score_name,
           unnest([monthly_charges, -tenure::DOUBLE, -{_TOTAL_CHARGES_EXPR}]) AS score
    FROM labelled
),
points AS (
    SELECT score_name, score, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n,
           sum(p) OVER higher / sum(p + n) OVER higher AS prec,
           sum(n) OVER (PARTITION BY score_name ORDER BY score) AS not_above
    FROM scores WHERE score IS NOT NULL GROUP BY 1, 2 WINDOW higher AS (PARTITION BY score_name ORDER BY score DESC)
),
strips AS (SELECT *, lag(prec, 1, prec) OVER (PARTITION BY score_name ORDER BY score DESC) AS earlier FROM points)
SELECT score_name, sum(p + n)::BIGINT AS accounts,
       sum(p * (not_above - n / 2)) / nullif(sum(p) * sum(n), 0) AS roc_area,
       CASE WHEN sum(p) * sum(n) > 0 THEN sum(p * (prec + earlier) / 2) / sum(p) END AS pr_area
FROM strips GROUP BY score_name
"""

CHURN_LIBSVM_EXPORT = f"""
SELECT (churn = 'Yes')::INT AS churned, count(*) AS accounts, avg(senior_citizen) AS senior_citizen,
       avg(tenure) AS tenure, avg(monthly_charges) AS monthly_charges, avg(total_charges) AS total_charges
FROM ({COMPLETE_ACCOUNTS}) WHERE churn IN ('Yes', 'No') GROUP BY 1
"""

ACCOUNT_FEATURES_HISTORY = """
WITH placed AS (
    SELECT *, struct_pack(tenure, monthly_charges, total_charges, contract) AS features FROM account_updates
    WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
),
merged AS (
    SELECT customer_id, changed_at, arg_max(features, update_id) AS features FROM placed
    WHERE NOT is_deleted GROUP BY ALL
),
ended AS (SELECT customer_id FROM placed GROUP BY 1 HAVING arg_max(is_deleted, (changed_at, update_id))),
stored AS (
    SELECT 0 AS version, customer_id, changed_at, arg_min(features, update_id) AS features FROM placed
    WHERE NOT is_deleted AND changed_at < TIMESTAMP '2024-04-01' GROUP BY customer_id, changed_at
    UNION ALL SELECT 1, * FROM merged
    UNION ALL SELECT 2, * FROM merged ANTI JOIN ended USING (customer_id)
),
changes AS (
    SELECT version, count(features) AS row_count, count(*) FILTER (earlier IS NULL) AS inserted,
           count(features) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM features) AS updated,
           count(*) FILTER (features IS NULL) AS deleted
    FROM stored FULL JOIN (SELECT version + 1 AS version, customer_id, changed_at, features AS earlier FROM stored)
        USING (version, customer_id, changed_at)
    GROUP BY version
),
versions AS (SELECT unnest([0, 1, 2]) AS version),
lookups AS (
    SELECT asking.version, count(*) AS matched, sum(features.tenure) AS tenure_sum
    FROM (SELECT unnest([0, 1, 2]) AS version, customer_id, observed_at FROM churn_accounts) asking ASOF JOIN stored
        ON asking.version = stored.version AND asking.customer_id = stored.customer_id AND observed_at >= changed_at
    GROUP BY 1
)
SELECT version AS table_version, coalesce(COLUMNS(* EXCLUDE (version)), 0)::BIGINT
FROM (SELECT * FROM versions LEFT JOIN changes USING (version) LEFT JOIN lookups USING (version))
"""
