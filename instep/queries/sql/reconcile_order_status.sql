WITH due AS (
    SELECT DISTINCT l_orderkey AS order_key, nullif(trim(l_linestatus, ' '), '') AS status
    FROM lineitem l
    WHERE l_linenumber = (SELECT max(l_linenumber) FROM lineitem WHERE l_orderkey = l.l_orderkey)
), shown AS (
    SELECT o_orderkey AS order_key, nullif(trim(o_orderstatus, ' '), '') AS status,
           nullif(o_orderstatus, '') IS NOT NULL AS can_go
    FROM orders
), gone AS (
    SELECT order_key, status FROM shown WHERE can_go EXCEPT SELECT * FROM due
)
SELECT 'Delete' AS action, * FROM gone
UNION ALL
SELECT 'Insert', *
FROM (SELECT * FROM due EXCEPT (SELECT order_key, status FROM shown EXCEPT SELECT * FROM gone))
