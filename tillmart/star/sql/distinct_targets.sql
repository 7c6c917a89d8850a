-- Targets without their copies, with the pieces of their month and a label made of all values.
SELECT DISTINCT
    salesoutletno::VARCHAR AS salesoutletno, monthyear,
    string_split(monthyear, ' ')[1] AS monthname, string_split(monthyear, ' ')[2] AS year,
    beans, beverage, food, merchendise, totalgoal,
    coalesce('(' || salesoutletno || ')', '-') || coalesce('(' || beans || ')', '-')
        || coalesce('(' || beverage || ')', '-') || coalesce('(' || food || ')', '-')
        || coalesce('(' || merchendise || ')', '-') || coalesce('(' || totalgoal || ')', '-')
        || coalesce('(' || monthyear || ')', '-') AS row_label
FROM sales_target
