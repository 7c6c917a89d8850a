-- Rows and the control total of each sales sheet.
-- uses: sales_by_weekday_and_time, rolling_lines_by_category, rolling_lines_by_group
-- uses: rolling_lines_by_type, rolling_lines_by_product, units_by_serving_size
-- uses: non_coffee_units_by_time, non_coffee_daily_shares, daily_list_margins
SELECT
    'cat_trans_daytime_dow' AS sheet, count(*) AS row_count,
    sum(no_of_transactions)::DOUBLE AS total
FROM sales_by_weekday_and_time
UNION ALL
SELECT 'prod_sold_pcat_7days', count(*), sum(cumulative_number) FROM rolling_lines_by_category
UNION ALL
SELECT 'prod_sold_pgroup_7days', count(*), sum(cumulative_sum) FROM rolling_lines_by_group
UNION ALL
SELECT 'prod_sold_ptype_7days', count(*), sum(cumulative_sum) FROM rolling_lines_by_type
UNION ALL
SELECT 'prod_sold_total_7days', count(*), sum(cumulative_sum) FROM rolling_lines_by_product
UNION ALL
SELECT 'volume_pcat', count(*), sum(total_sold) FROM units_by_serving_size
UNION ALL
SELECT 'non_coffee_daytime', count(*), sum(total_sold) FROM non_coffee_units_by_time
UNION ALL
SELECT 'percentage', count(*), sum(revenue::DECIMAL(38, 2)) FROM non_coffee_daily_shares
UNION ALL
SELECT 'netto_sales', count(*), sum(net_revenue::DECIMAL(38, 2)) FROM daily_list_margins
