-- Running revenue over running numbered lines, rounded in whole cents.
-- uses: running_shift_totals
SELECT
    employee, above.salesoutletno,
    sign(above.total) * ((2 * abs(above.total) + below.total) // nullif(2 * below.total, 0)) / 100
        AS ratio_earn_per_transaction_last_week,
    datee
FROM running_shift_totals AS above JOIN running_shift_totals AS below USING (employee, datee)
WHERE above.measure = 'cents' AND below.measure = 'numbered'
