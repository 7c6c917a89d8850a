-- Examples for analysts, to be run with `tillmart sql`.
--
-- A key with several versions has several dimension rows, and its facts are repeated. These
-- queries reduce both sides of a join first, so that repeats change nothing.
--
-- Nulls sort first in ascending order here. Write NULLS LAST where a query from another engine
-- relies on the opposite, above all in the windows of ranks and rolling sums.

-- name: largest_sale_by_city
WITH outlet_sale AS (
    SELECT salesoutlet_id, max(saleamount) AS largest FROM sales_receipt GROUP BY salesoutlet_id
),
outlet_city AS (
    SELECT salesoutlet_id, max(storecity) AS city FROM sales_outlet GROUP BY salesoutlet_id
)
SELECT city, count(*) AS outlets, max(largest) AS largest_sale
FROM outlet_sale JOIN outlet_city USING (salesoutlet_id)
GROUP BY city
ORDER BY largest_sale DESC;

-- name: waste_by_product
-- Few counts are alike once their numbered repeats are gone. The hint shuffles them before they are
-- compared, so that no scan holds all that it reads, and keeps an outlet's day together.
WITH pastry_count AS (
    SELECT /*+ REPARTITION(salesoutlet_id, date_id) */ *
    FROM pastry_inventory
    WHERE inventoryno LIKE '%#1'
),
product_waste AS (
    SELECT product_id, sum(waste) AS wasted
    FROM (
        SELECT DISTINCT salesoutlet_id, product_id, date_id, stoctquantity, soldquantity, waste
        FROM pastry_count
    )
    GROUP BY product_id
),
product_name AS (
    SELECT product_id, max(productname) AS productname FROM product GROUP BY product_id
)
SELECT productname, wasted
FROM product_waste JOIN product_name USING (product_id)
ORDER BY wasted DESC;

-- name: highest_goal_by_month
SELECT year, monthno, max(totalgoal) AS highest_goal
FROM sales_target
JOIN (SELECT DISTINCT month_id, CAST(year AS VARCHAR) AS year, monthno FROM "date")
    USING (month_id, year)
GROUP BY year, monthno
ORDER BY year, monthno;

-- name: staff_by_position
SELECT staffposition AS "Position", count(DISTINCT staff_id) AS "People who held it"
FROM staff
GROUP BY staffposition;

-- name: sign_ups_by_year
SELECT year(customersince) AS sign_up_year, count(DISTINCT customer_id) AS customers
FROM customer
GROUP BY sign_up_year
ORDER BY sign_up_year;
