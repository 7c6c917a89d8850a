-- A streak starts on a sold-out day that does not follow another.
-- uses: latest_counts
WITH sold_out AS (
    SELECT *, lag(transactiondate) OVER shelf IS DISTINCT FROM transactiondate - 1 AS is_start
    FROM latest_counts
    WHERE stoctquantity > 0 AND soldquantity >= stoctquantity
    WINDOW shelf AS (PARTITION BY salesoutletno, productno ORDER BY transactiondate)
),
streak_days AS (
    SELECT *, max(if(is_start, transactiondate, NULL)) OVER so_far AS first_day
    FROM sold_out
    WINDOW so_far AS (PARTITION BY salesoutletno, productno ORDER BY transactiondate)
)
SELECT
    salesoutletno, productno, first_day, max(transactiondate) AS last_day,
    count(*)::INT AS day_count, sum(soldquantity)::BIGINT AS units
FROM streak_days
GROUP BY ALL
HAVING count(*) >= 2
