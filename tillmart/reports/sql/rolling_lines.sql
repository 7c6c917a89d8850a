-- For each level of the product hierarchy: daily lines per value and their seven-row sum.
-- uses: product_lines
WITH daily AS (
    SELECT tier, member, date, count(member) AS lines
    FROM (SELECT date, productgroup, productcategory, producttype, productname FROM product_lines)
    UNPIVOT INCLUDE NULLS (
        member FOR tier IN (productgroup, productcategory, producttype, productname)
    )
    GROUP BY ALL
)
SELECT *, (sum(lines) OVER recent)::BIGINT AS recent_lines
FROM daily
WINDOW recent AS (PARTITION BY tier, member ORDER BY date NULLS LAST ROWS 6 PRECEDING)
