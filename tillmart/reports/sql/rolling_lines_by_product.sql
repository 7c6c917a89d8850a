-- Daily and rolling lines per product name.
-- uses: rolling_lines
SELECT
    member AS product_name, lines AS number_of_products_sold, date, recent_lines AS cumulative_sum
FROM rolling_lines
WHERE tier = 'productname'
