-- Four measures, each as a running total over an employee's newest shifts that have it.
-- uses: customer_lines, staff_dimension, date_dimension, outlet_dimension, product_dimension
WITH served AS (
    SELECT
        stafffirstname || ' ' || stafflastname AS employee, salesoutletno, date AS datee,
        product_id, transactionno, saleamount
    FROM customer_lines
    JOIN staff_dimension USING (staff_id)
    JOIN date_dimension USING (date_id)
    LEFT JOIN outlet_dimension USING (salesoutlet_id)
    WHERE employee IS NOT NULL
),
shifts AS (
    SELECT 'cents' AS measure, employee, salesoutletno, datee, (sum(saleamount) * 100)::HUGEINT AS n
    FROM served GROUP BY ALL
    UNION ALL
    SELECT 'numbered', employee, salesoutletno, datee, count(transactionno)
    FROM served GROUP BY ALL
    UNION ALL
    SELECT 'categorised', employee, salesoutletno, datee, count(productcategory)
    FROM served JOIN product_dimension USING (product_id) GROUP BY ALL
    UNION ALL
    SELECT 'extras', employee, salesoutletno, datee, count(*)
    FROM served JOIN product_dimension USING (product_id)
    WHERE productcategory NOT IN ('Tea', 'Coffee', 'Drinking Chocolate') GROUP BY ALL
),
newest AS (
    SELECT * FROM shifts AS shift
    WHERE 6 >= (
        SELECT count(*) FROM shifts AS later
        WHERE later.measure = shift.measure AND later.employee = shift.employee
            AND later.datee > shift.datee
    )
)
SELECT *, sum(n) OVER backwards AS total
FROM newest
WINDOW backwards AS (
    PARTITION BY measure, employee ORDER BY datee DESC, salesoutletno NULLS LAST ROWS 6 PRECEDING
)
