-- A churn-style customer table built from customers and their orders.
SELECT c.c_custkey AS row_id,
       CAST((year(o.last_d) - year(o.first_d)) * 12 + (month(o.last_d) - month(o.first_d)) AS BIGINT) AS tenure,
       CAST(o.n_orders AS BIGINT) AS n_orders, c.c_acctbal AS balance, c.c_mktsegment AS segment,
       date_diff('day', o.last_d, DATE '2001-08-01') / 365.0
         + 0.5 * ((CAST(('0x' || substr(md5('42|idle|' || c.c_custkey), 1, 13)) AS BIGINT) + 0.5) / 4503599627370496.0 - 0.5)
         AS idle_years,
       CASE WHEN c.c_custkey % 97 = 0 THEN ' ' ELSE CAST(CAST(o.total AS DECIMAL(18, 2)) AS VARCHAR) END AS total_charges,
       CASE WHEN c.c_custkey % 11 = 0 THEN ' ' || (CASE WHEN o.last_d < DATE '2000-11-01' THEN 'Yes' ELSE 'No' END) || ' '
            ELSE (CASE WHEN o.last_d < DATE '2000-11-01' THEN 'Yes' ELSE 'No' END) END AS churned
FROM customer c
JOIN (SELECT o_custkey, count(*) AS n_orders, CAST(min(o_orderdate) AS DATE) AS first_d,
             CAST(max(o_orderdate) AS DATE) AS last_d, sum(o_totalprice) AS total
      FROM orders GROUP BY o_custkey) o ON c.c_custkey = o.o_custkey
