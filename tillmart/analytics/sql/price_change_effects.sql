-- Sales in the 28 days before and from each change of a product's retail price or promotion.
-- uses: product_history, sale_lines
WITH changes AS (
    SELECT
        later.productno, later.valid_from AS change_date,
        earlier.currentretailprice AS old_price, later.currentretailprice AS new_price,
        earlier.ispromoitem AS old_promo, later.ispromoitem AS new_promo
    FROM product_history AS earlier
    JOIN product_history AS later
        ON later.productno = earlier.productno AND later.version_no = earlier.version_no + 1
    WHERE old_price IS DISTINCT FROM new_price OR old_promo IS DISTINCT FROM new_promo
),
nearby AS (
    SELECT
        changes.*, quantity, saleamount,
        line.productno = changes.productno AS own, transactiondate >= change_date AS since
    FROM changes
    JOIN sale_lines AS line ON transactiondate BETWEEN change_date - 28 AND change_date + 27
)
SELECT
    productno, change_date, old_price, new_price, old_promo, new_promo,
    coalesce(sum(quantity) FILTER (own AND NOT since), 0)::BIGINT AS units_before,
    coalesce(sum(quantity) FILTER (own AND since), 0)::BIGINT AS units_after,
    coalesce(sum(saleamount) FILTER (own AND NOT since), 0)::DOUBLE AS revenue_before,
    coalesce(sum(saleamount) FILTER (own AND since), 0)::DOUBLE AS revenue_after,
    units_after / nullif(units_before, 0) / nullif(
        sum(quantity) FILTER (NOT own AND since)
            / nullif(sum(quantity) FILTER (NOT own AND NOT since), 0),
        0
    ) AS lift
FROM nearby
GROUP BY productno, change_date, old_price, new_price, old_promo, new_promo
