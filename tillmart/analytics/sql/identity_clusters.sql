-- Every account that each account can reach through shared emails or cards.
WITH RECURSIVE contacts AS (
    SELECT DISTINCT
        customerno, kind,
        translate(trim(written, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS contact
    FROM (SELECT customerno, customeremail, loyaltycardnumber FROM sales_receipt)
    UNPIVOT (written FOR kind IN (customeremail, loyaltycardnumber))
    WHERE customerno IS NOT NULL AND contact NOT IN ('', 'null')
),
reach (customerno, reached) AS (
    SELECT customerno, customerno FROM sales_receipt WHERE customerno IS NOT NULL
    UNION
    SELECT reach.customerno, theirs.customerno
    FROM reach
    JOIN contacts AS ours ON ours.customerno = reach.reached
    JOIN contacts AS theirs ON theirs.kind = ours.kind AND theirs.contact = ours.contact
)
SELECT customerno, min(reached) AS person_no, count(*) AS accounts FROM reach GROUP BY ALL
