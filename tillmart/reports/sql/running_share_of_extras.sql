-- Running lines of extras over running lines of any category, rounded in whole hundredths.
-- uses: running_shift_totals
SELECT
    employee, above.salesoutletno,
    ((200 * above.total + below.total) // nullif(2 * below.total, 0)) / 100
        AS ratio_non_coffee_tea_chocolate_to_all_sold,
    datee
FROM running_shift_totals AS above JOIN running_shift_totals AS below USING (employee, datee)
WHERE above.measure = 'extras' AND below.measure = 'categorised'
