-- Products with the highest and the lowest rating.
WITH product_totals AS (
  SELECT t.product_id, p.name AS product_name, p.category AS product_category, t.rev AS revenue_exact,
         round(t.rev, 2) AS total_revenue, CAST(t.qty AS BIGINT) AS total_quantity, p.rating AS avg_rating,
         CAST(p.reviews_count AS BIGINT) AS total_reviews
  FROM (SELECT product_id, sum(total_price) AS rev, sum(quantity) AS qty
        FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) t
  JOIN dim_product p USING (product_id)
),
b AS (SELECT max(avg_rating) AS hi, min(avg_rating) AS lo FROM product_totals)
SELECT product_id, 'highest' AS extreme, product_name, CAST(avg_rating AS DOUBLE) AS avg_rating, total_quantity AS total_sales_qty
FROM product_totals, b WHERE avg_rating = b.hi
UNION ALL
SELECT product_id, 'lowest' AS extreme, product_name, CAST(avg_rating AS DOUBLE) AS avg_rating, total_quantity AS total_sales_qty
FROM product_totals, b WHERE avg_rating = b.lo
