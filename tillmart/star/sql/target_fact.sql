-- One row per distinct target, with the ids that the dimensions know.
-- uses: distinct_targets, outlet_dimension, date_dimension
SELECT
    salesoutlet_id, monthyear, month_id, year, beans, beverage, food, merchendise, totalgoal,
    row_label AS salestargetno, md5(row_label) AS sales_target_id
FROM distinct_targets
LEFT JOIN (SELECT DISTINCT salesoutletno, salesoutlet_id FROM outlet_dimension)
    USING (salesoutletno)
LEFT JOIN (SELECT DISTINCT monthname, month_id FROM date_dimension) USING (monthname)
