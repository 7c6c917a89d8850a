-- Daily and rolling lines per product group.
-- uses: rolling_lines
SELECT
    member AS group_of_product, lines AS number_of_product_sold_from_group, date,
    recent_lines AS cumulative_sum
FROM rolling_lines
WHERE tier = 'productgroup'
