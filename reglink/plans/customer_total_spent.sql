-- Total order value per customer, NULL without orders.
SELECT c.c_custkey AS id,
       CAST(sum(round(CAST(o.o_totalprice AS DECIMAL(38, 10)), 2)) AS DECIMAL(18, 2)) AS total_spent
FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey
GROUP BY c.c_custkey
