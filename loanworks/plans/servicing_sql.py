"""Reference SQL (DuckDB dialect) for booked loans and collateral.

Lateness is worked out for every loan on every calendar day, straight from its definition.
"""

from __future__ import annotations

from loanworks.plans.decisions_sql import SCALED_CREDIT_DECISIONS_SQL, WORST_HISTORY_DECISIONS_SQL
from loanworks.plans.reference_sql import CLEAN_APPLICATION_DECISIONS_SQL

CURRENT_CTE = """
current_apps AS (
    SELECT DISTINCT ON (application_id) application_id, customer_id, loan_amount, loan_term_months, submitted_at
    FROM loan_application ORDER BY application_id, received_at DESC
)"""

REPAYMENT_CTES = """
entries AS (
    SELECT application_id, entry_type, amount_cents, booked_at::DATE AS day
    FROM (SELECT DISTINCT ON (entry_id) * FROM loan_ledger)
    WHERE application_id IS NOT NULL AND amount_cents IS NOT NULL AND booked_at::DATE <= DATE '2026-12-31'
),
daily AS (
    SELECT application_id, day, sum(CASE WHEN entry_type = 'DUE' THEN amount_cents ELSE 0 END) AS due,
           sum(CASE WHEN entry_type = 'PAID' THEN amount_cents ELSE 0 END) AS paid
    FROM entries GROUP BY ALL
),
booked AS (
    SELECT application_id, min(day) AS first_day FROM entries GROUP BY ALL HAVING count_if(entry_type = 'DUE') > 0
),
calendar AS (
    SELECT application_id, unnest(generate_series(first_day, DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day FROM booked
),
totals AS (
    SELECT application_id, day, sum(coalesce(due, 0)) OVER w AS due, sum(coalesce(paid, 0)) OVER w AS paid
    FROM calendar LEFT JOIN daily USING (application_id, day)
    WINDOW w AS (PARTITION BY application_id ORDER BY day)
),
lateness AS (
    SELECT t.application_id, t.day, t.due, t.paid, coalesce(t.day - min(s.day), 0) AS late
    FROM totals t LEFT JOIN (SELECT * FROM totals SEMI JOIN daily USING (application_id, day)) s
      ON s.application_id = t.application_id AND s.day <= t.day AND s.due > t.paid
    GROUP BY t.application_id, t.day, t.due, t.paid
),
loans AS (
    SELECT application_id, max_by(due, day)::BIGINT AS due_cents, max_by(paid, day)::BIGINT AS paid_cents,
           greatest(max_by(due - paid, day), 0)::BIGINT AS arrears_cents, max_by(late, day)::INT AS days_past_due,
           max(late)::INT AS days_past_due_max, min(day) FILTER (WHERE late > 60) AS serious_since
    FROM lateness GROUP BY ALL
)"""

LOAN_REPAYMENT_STATUS_SQL = f"WITH {REPAYMENT_CTES} SELECT * EXCLUDE (serious_since) FROM loans"

DELINQUENCY_ALERTS_SQL = f"""
WITH {REPAYMENT_CTES}
SELECT application_id, serious_since, (due - paid)::BIGINT FROM loans JOIN lateness USING (application_id) WHERE day = serious_since
"""

VINTAGE_DELINQUENCY_SQL = f"""
WITH {REPAYMENT_CTES}, {CURRENT_CTE},
vintages AS (
    SELECT date_trunc('month', submitted_at::DATE)::DATE AS submitted, serious_since FROM loans JOIN current_apps USING (application_id)
),
months AS (
    SELECT submitted, unnest(generate_series(submitted, DATE '2026-12-01', INTERVAL 1 MONTH)) AS report FROM (SELECT DISTINCT submitted FROM vintages)
)
SELECT strftime(submitted, '%Y-%m'), strftime(report, '%Y-%m'), count(*),
       count_if(coalesce(serious_since < report + INTERVAL 1 MONTH, false)) AS late, late / count(*)
FROM months JOIN vintages USING (submitted) GROUP BY submitted, report
"""

POLICY_BACKTEST_SQL = f"""
WITH {REPAYMENT_CTES},
outcomes AS (
    SELECT DISTINCT 'default' AS policy, application_id, decision, risk_category FROM ({WORST_HISTORY_DECISIONS_SQL})
    UNION ALL
    SELECT DISTINCT 'scaled', application_id, decision, risk_category FROM ({SCALED_CREDIT_DECISIONS_SQL})
),
judged AS (
    SELECT p.policy, l.*, CASE WHEN o.policy IS NULL THEN 'NONE' ELSE decision END AS decision,
           CASE WHEN o.policy IS NULL THEN 'NONE' ELSE risk_category END AS risk_category
    FROM loans l CROSS JOIN (VALUES ('default'), ('scaled')) p(policy)
    LEFT JOIN outcomes o ON o.policy = p.policy AND o.application_id = l.application_id
)
SELECT policy, decision, risk_category, count(*), count_if(days_past_due_max > 60), count_if(days_past_due_max > 60) / count(*),
       sum(due_cents)::BIGINT, sum(arrears_cents)::BIGINT
FROM judged GROUP BY policy, decision, risk_category
"""

COLLATERAL_CTES = f"""{CURRENT_CTE},
asset_values AS (
    SELECT DISTINCT ON (asset_id) asset_id, appraised_value AS value FROM collateral_pledge
    WHERE asset_id IS NOT NULL AND appraised_value IS NOT NULL AND NOT isnan(appraised_value)
    ORDER BY asset_id, appraised_at DESC, appraised_value
),
pledged AS (
    SELECT DISTINCT application_id, asset_id, customer_id, loan_amount FROM collateral_pledge JOIN current_apps USING (application_id)
    WHERE asset_id IS NOT NULL
),
approved AS (SELECT DISTINCT application_id FROM ({CLEAN_APPLICATION_DECISIONS_SQL}) WHERE decision = 'APPROVED')"""

LOAN_TO_VALUE_CHECK_SQL = f"""
WITH {COLLATERAL_CTES},
shared AS (SELECT asset_id, count(*) > 1 AS shared FROM pledged GROUP BY asset_id),
covered AS (
    SELECT application_id, any_value(loan_amount) AS loan_amount, coalesce(sum(value), 0) AS collateral_value, count_if(shared) AS shared_assets
    FROM pledged JOIN shared USING (asset_id) LEFT JOIN asset_values USING (asset_id) GROUP BY application_id
)
SELECT *, CASE WHEN collateral_value > 0 THEN loan_amount / collateral_value END AS ltv_ratio,
       coalesce(ltv_ratio <= 0.80, false), application_id IN (FROM approved)
FROM covered
"""

CONNECTED_BORROWER_EXPOSURE_SQL = f"""
WITH RECURSIVE {COLLATERAL_CTES},
owners AS (SELECT DISTINCT asset_id, customer_id FROM pledged WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
    FROM owners a JOIN (SELECT asset_id, min(customer_id) AS customer_id FROM owners GROUP BY asset_id) b USING (asset_id)
),
reach AS (
    SELECT DISTINCT customer_id AS id, customer_id AS other FROM current_apps WHERE customer_id IS NOT NULL
    UNION
    SELECT id, CASE WHEN other = a THEN b ELSE a END FROM reach JOIN links ON other = a OR other = b
),
members AS (SELECT id AS customer_id, min(other) AS group_id FROM reach GROUP BY id),
lent AS (
    SELECT group_id, count(DISTINCT customer_id) AS customers, count(*) AS applications,
           coalesce(sum(loan_amount) FILTER (WHERE application_id IN (FROM approved)), 0) AS amount
    FROM current_apps JOIN members USING (customer_id) GROUP BY group_id
),
secured AS (
    SELECT group_id, sum(value) AS value
    FROM (SELECT DISTINCT group_id, asset_id FROM owners JOIN members USING (customer_id)) JOIN asset_values USING (asset_id) GROUP BY group_id
)
SELECT customer_id, group_id, customers, applications, amount, coalesce(value, 0)
FROM members JOIN lent USING (group_id) LEFT JOIN secured USING (group_id)
"""

APPLICATION_HISTORY_FEATURES_SQL = f"""
WITH {REPAYMENT_CTES}, {CURRENT_CTE},
pulls AS (SELECT DISTINCT ON (customer_id, reported_at) * FROM credit_history),
past AS (SELECT DISTINCT ON (history_id) * FROM loan_history),
past_counts AS (
    SELECT application_id, count(*) AS past_loans, count_if(days_past_due_max > 60) AS delinquent_loans
    FROM current_apps a JOIN past p ON p.customer_id = a.customer_id AND p.reported_at < a.submitted_at GROUP BY ALL
),
earlier AS (
    SELECT DISTINCT a.application_id, a.submitted_at::DATE - 1 AS day, o.application_id AS other
    FROM current_apps a JOIN loan_application o
      ON o.customer_id = a.customer_id AND o.received_at < a.submitted_at AND o.application_id != a.application_id
),
first_due AS (SELECT application_id, min(day) AS first_due FROM entries WHERE entry_type = 'DUE' GROUP BY ALL),
behind AS (
    SELECT e.application_id, count(*) AS earlier_applications, coalesce(sum(greatest(t.due - t.paid, 0)) FILTER (WHERE first_due <= e.day), 0) AS arrears
    FROM earlier e LEFT JOIN totals t ON t.application_id = e.other AND t.day = e.day LEFT JOIN first_due f ON f.application_id = e.other
    GROUP BY ALL
)
SELECT a.application_id, a.customer_id, a.submitted_at, credit_score, total_existing_debt, bankruptcies, late_payments_count, reported_at,
       coalesce(past_loans, 0), coalesce(delinquent_loans, 0), coalesce(earlier_applications, 0), coalesce(arrears, 0)::BIGINT
FROM current_apps a
ASOF LEFT JOIN pulls p ON p.customer_id = a.customer_id AND p.reported_at < a.submitted_at
LEFT JOIN past_counts USING (application_id)
LEFT JOIN behind USING (application_id)
"""

# The chance to be in default k months ahead, for k = 0 to 12, each from the one before.
DEFAULT_CHANCE_CTES = "".join(
    f""",
chance_{k} AS (
    SELECT i.stage, CASE WHEN i.stage = 3 THEN 1 WHEN count(r.rate) = 0 THEN 0 ELSE sum(r.rate * c.chance) END AS chance
    FROM range(4) i(stage) LEFT JOIN rates r ON r.stage = i.stage LEFT JOIN chance_{k - 1} c ON c.stage = r.next GROUP BY i.stage
)"""
    for k in range(1, 13)
)

LOAN_LOSS_PROVISIONS_SQL = f"""
WITH {REPAYMENT_CTES}, {CURRENT_CTE},
first_due AS (
    SELECT application_id, min(day) AS first_day, count(*) AS instalments, max(day) AS last_day FROM entries WHERE entry_type = 'DUE' GROUP BY ALL
),
latest_due AS (
    SELECT application_id, max(amount_cents) AS instalment FROM entries JOIN first_due USING (application_id)
    WHERE entry_type = 'DUE' AND day = last_day GROUP BY ALL
),
month_ends AS (
    SELECT application_id, day, CASE WHEN late <= 0 THEN 0 WHEN late <= 30 THEN 1 WHEN late <= 60 THEN 2 ELSE 3 END AS stage
    FROM lateness JOIN first_due USING (application_id) WHERE day = last_day(day) AND day >= first_day
),
moves AS (SELECT stage, lead(stage) OVER (PARTITION BY application_id ORDER BY day) AS next FROM month_ends),
rates AS (
    SELECT stage, next, count(*) / sum(count(*)) OVER (PARTITION BY stage) AS rate FROM moves WHERE next IS NOT NULL GROUP BY stage, next
),
chance_0 AS (SELECT stage, CASE WHEN stage = 3 THEN 1 ELSE 0 END AS chance FROM range(4) i(stage)){DEFAULT_CHANCE_CTES}
SELECT application_id, stage::INT,
       (arrears_cents + coalesce(greatest(loan_term_months - instalments, 0) * instalment, 0))::BIGINT AS exposure, chance, exposure * chance
FROM loans JOIN first_due USING (application_id) JOIN latest_due USING (application_id)
JOIN month_ends USING (application_id) JOIN chance_12 USING (stage) LEFT JOIN current_apps USING (application_id)
WHERE day = DATE '2026-12-31'
"""
