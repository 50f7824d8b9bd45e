-- Average check per buying customer.
WITH customer_totals AS (
  SELECT t.customer_id, concat_ws(' ', c.first_name, c.last_name) AS full_name, c.country,
         round(t.rev, 2) AS total_purchases, t.n AS orders_count,
         CASE WHEN t.n > 0 THEN (sign(round(t.rev, 2)) * ((2 * abs(CAST(round(t.rev, 2) * 100 AS HUGEINT)) + t.n) // (2 * t.n))) * 0.01 END AS avg_check
  FROM (SELECT customer_id, sum(total_price) AS rev, count(sale_id) AS n
        FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY customer_id) t
  JOIN dim_customer c USING (customer_id)
)
SELECT customer_id, orders_count, CAST(avg_check AS DOUBLE) AS avg_check FROM customer_totals
