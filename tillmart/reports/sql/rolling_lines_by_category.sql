-- Daily and rolling lines per product category.
-- uses: rolling_lines
SELECT
    member AS category_of_product, lines AS number_of_product_sold_from_category, date,
    recent_lines AS cumulative_number
FROM rolling_lines
WHERE tier = 'productcategory'
