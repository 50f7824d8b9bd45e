-- Revenue, orders, average check and rank per seller.
WITH t AS (
  SELECT f.seller_id, concat_ws(' ', s.first_name, s.last_name) AS full_name, s.country,
         round(sum(f.total_price), 2) AS total_revenue, count(f.sale_id) AS orders
  FROM fact_sales f JOIN dim_seller s USING (seller_id) GROUP BY ALL
)
SELECT seller_id, full_name, country, CAST(total_revenue AS DOUBLE) AS total_revenue, orders,
       CAST(CASE WHEN orders > 0 THEN (sign(total_revenue) * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + orders) // (2 * orders))) * 0.01 END AS DOUBLE) AS avg_check,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS BIGINT) AS sales_rank
FROM t
