-- The share of each first-purchase month's customers that is active in each later month.
WITH activity AS (
    SELECT customerno, date_trunc('month', transactiondate)::DATE AS active_month
    FROM sales_receipt
    WHERE customerno IS NOT NULL AND transactiondate IS NOT NULL
),
members AS (SELECT customerno, min(active_month) AS cohort_month FROM activity GROUP BY ALL),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT
    cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
    count(DISTINCT customerno) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM activity JOIN members USING (customerno) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
