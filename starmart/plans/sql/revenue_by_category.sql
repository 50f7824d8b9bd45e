-- Revenue, units and products per category.
WITH product_totals AS (
  SELECT t.product_id, p.name AS product_name, p.category AS product_category, t.rev AS revenue_exact,
         round(t.rev, 2) AS total_revenue, CAST(t.qty AS BIGINT) AS total_quantity, p.rating AS avg_rating,
         CAST(p.reviews_count AS BIGINT) AS total_reviews
  FROM (SELECT product_id, sum(total_price) AS rev, sum(quantity) AS qty
        FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) t
  JOIN dim_product p USING (product_id)
)
SELECT product_category, CAST(round(sum(revenue_exact), 2) AS DOUBLE) AS total_revenue,
       CAST(sum(total_quantity) AS BIGINT) AS total_quantity, count(*) AS products
FROM product_totals GROUP BY product_category
