-- Distinct targets, each once per outlet row and date row with its month name.
-- uses: distinct_targets, outlet_dimension, date_dimension
SELECT *, md5(salestargetno) AS sales_target_id
FROM (
    SELECT
        salesoutlet_id, monthyear, month_id, distinct_targets.year,
        beans, beverage, food, merchendise, totalgoal,
        row_label || '#' || row_number() OVER (PARTITION BY row_label) AS salestargetno
    FROM distinct_targets
    LEFT JOIN outlet_dimension USING (salesoutletno)
    LEFT JOIN date_dimension USING (monthname)
)
