-- Each order's last line, its number of lines and its number of distinct lines.
WITH trimmed AS (
    SELECT line_no, regexp_replace(COLUMNS(* EXCLUDE (line_no)), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
    FROM order_export
), cells AS (
    SELECT line_no, nullif(nullif(nullif(COLUMNS(* EXCLUDE (line_no)), ''), 'nan'), 'None') FROM trimmed
), lines AS (
    SELECT line_no, coalesce(order_id, 'Unknown') AS order_id,
        TRY_CAST(regexp_extract(
            COLUMNS('^(order_date)$'),
            '^' || '[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2})?' || '$') AS TIMESTAMP)
    FROM cells
), versions AS (
    SELECT min(line_no) AS first_line, * EXCLUDE (line_no) FROM order_export GROUP BY ALL
)
SELECT order_id, line_no, order_date, count(*) OVER same_order AS line_count,
    count(*) FILTER (line_no IN (SELECT first_line FROM versions)) OVER same_order AS version_count
FROM lines
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS FIRST, line_no DESC) = 1
