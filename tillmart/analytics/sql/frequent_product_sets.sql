-- Frequent sets, grown by one greater product at a time within the baskets that hold them.
-- uses: basket_members
WITH RECURSIVE everything AS (SELECT count(DISTINCT transactionno) AS n FROM basket_members),
held (transactionno, items) AS (
    SELECT DISTINCT transactionno, []::BIGINT[] FROM basket_members
    UNION ALL
    SELECT transactionno, list_append(items, productno)
    FROM held JOIN basket_members USING (transactionno)
    WHERE len(items) = 0 OR productno > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, productno)
        >= (SELECT greatest(3, n / 2000) FROM everything)
)
SELECT
    array_to_string(items, ',') AS products, len(items)::INT AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM everything) AS support
FROM held
WHERE len(items) > 0
GROUP BY items
