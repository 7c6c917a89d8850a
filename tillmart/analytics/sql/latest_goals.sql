-- The last stated value of each goal per outlet and well-formed month.
SELECT salesoutletno, monthyear, goal_name, goal
FROM sales_target
UNPIVOT INCLUDE NULLS (goal FOR goal_name IN (beans, beverage, food, merchendise, totalgoal))
WHERE salesoutletno IS NOT NULL AND monthyear = strftime(try_strptime(monthyear, '%B %Y'), '%B %Y')
QUALIFY 1 = row_number() OVER (
    PARTITION BY salesoutletno, monthyear, goal_name
    ORDER BY uploaddate DESC, uploadno DESC, goal DESC NULLS LAST
)
