-- ABC classes by cumulative revenue share.
WITH r AS (
  SELECT f.product_id, sum(f.total_price) AS rev
  FROM fact_sales f JOIN dim_product p USING (product_id) GROUP BY f.product_id HAVING sum(f.total_price) IS NOT NULL
), c AS (
  SELECT product_id, rev, sum(rev) OVER (ORDER BY rev DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(rev) OVER () AS total
  FROM r
)
SELECT product_id, CAST(rev AS DOUBLE) AS revenue, CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN cum * 5 <= total * 4 THEN 'A' WHEN cum * 20 <= total * 19 THEN 'B' ELSE 'C' END AS abc_class
FROM c
