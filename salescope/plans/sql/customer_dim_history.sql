-- Every buyer version with validity intervals.
WITH ch AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_updates) WHERE op IN ('I', 'U', 'D')
),
ev AS (
  SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment, c_loaded_at AS t, 0 AS kind,
         CAST(NULL AS BIGINT) AS id, TRUE AS opens FROM raw_customers
  UNION ALL
  SELECT c_custkey, c_name, c_nationkey, c_acctbal, c_mktsegment, changed_at, 1, update_id, op <> 'D' FROM ch
),
linked AS (
  SELECT *, lead(t) OVER (PARTITION BY c_custkey ORDER BY kind, t NULLS LAST, id NULLS FIRST) AS next_t FROM ev
)
SELECT c_custkey,
       CAST(row_number() OVER (PARTITION BY c_custkey ORDER BY kind, t NULLS LAST, id NULLS FIRST) AS INTEGER) AS version,
       c_name, c_nationkey, c_acctbal, c_mktsegment, t AS valid_from, next_t AS valid_to,
       next_t IS NULL AS is_current
FROM linked WHERE opens
