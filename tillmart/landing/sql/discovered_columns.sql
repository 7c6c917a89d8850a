-- What the values under each header name look like.
WITH records AS (
    SELECT *, regexp_extract_all(linetext || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM landing_lines
    WHERE regexp_full_match(linetext || ',', '(("([^"]|"")*"|[^",]*),)+')
),
fields AS (
    SELECT
        uploadno, objectkey, lineno, len(written) AS width, place,
        if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece) AS field
    FROM (SELECT *, unnest(written) AS piece, generate_subscripts(written, 1) AS place FROM records)
),
tallies AS (
    SELECT
        objectkey, head.field AS column_name, count(DISTINCT uploadno) AS files,
        count(*) FILTER (body.field <> '') AS value_count,
        count(*) FILTER (regexp_full_match(body.field, '-?[0-9]{1,18}')) AS integer_count,
        count(*) FILTER (regexp_full_match(body.field, '-?[0-9]{1,18}(\.[0-9]+)?')) AS number_count
    FROM (SELECT * FROM fields WHERE lineno = 1) AS head
    LEFT JOIN (SELECT * FROM fields WHERE lineno > 1) AS body
        USING (uploadno, objectkey, width, place)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN value_count = 0 OR value_count > number_count THEN 'string'
        WHEN value_count = integer_count THEN 'bigint'
        ELSE 'double'
    END AS inferred_type
FROM tallies
