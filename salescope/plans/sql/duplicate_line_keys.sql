-- Line keys on more than one row, with row count and distinct versions.
WITH v AS (SELECT *, count(*) AS n FROM raw_lineitems GROUP BY ALL)
SELECT l_orderkey, l_linenumber, sum(n) AS cnt, count(*) AS distinct_versions
FROM v GROUP BY l_orderkey, l_linenumber HAVING sum(n) > 1
