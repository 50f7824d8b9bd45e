-- Population Pearson correlation of rating and units.
WITH product_totals AS (
  SELECT t.product_id, p.name AS product_name, p.category AS product_category, t.rev AS revenue_exact,
         round(t.rev, 2) AS total_revenue, CAST(t.qty AS BIGINT) AS total_quantity, p.rating AS avg_rating,
         CAST(p.reviews_count AS BIGINT) AS total_reviews
  FROM (SELECT product_id, sum(total_price) AS rev, sum(quantity) AS qty
        FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) t
  JOIN dim_product p USING (product_id)
),
x AS (SELECT CAST(avg_rating AS DOUBLE) AS x, CAST(total_quantity AS DOUBLE) AS y FROM product_totals
      WHERE avg_rating IS NOT NULL AND total_quantity IS NOT NULL)
SELECT count(*) AS products,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM x
