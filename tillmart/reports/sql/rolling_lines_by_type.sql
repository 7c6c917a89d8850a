-- Daily and rolling lines per product type.
-- uses: rolling_lines
SELECT
    member AS group_of_type, lines AS number_of_product_sold_from_type, date,
    recent_lines AS cumulative_sum
FROM rolling_lines
WHERE tier = 'producttype'
