-- Counts per column. How types and sample values are spelled is not stated here.
SELECT column_name, count(cell) AS non_null_count, count(*) - count(cell) AS missing_count,
    count(DISTINCT cell) AS unique_count
FROM (SELECT COLUMNS(*)::TEXT FROM order_history) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
