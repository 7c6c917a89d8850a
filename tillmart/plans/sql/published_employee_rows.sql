-- The rows of both employee sheets.
-- uses: running_revenue_per_line, running_share_of_extras
SELECT *
FROM (
    SELECT 'employee_trans_ratio', * FROM running_revenue_per_line
    UNION ALL
    SELECT 'employee_non_tea_coffee_ratio', * FROM running_share_of_extras
) AS sheets (sheet, employee, salesoutletno, ratio, datee)
