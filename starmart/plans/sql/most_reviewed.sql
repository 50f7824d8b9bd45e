-- Ten products with the most reviews, ties kept.
WITH product_totals AS (
  SELECT t.product_id, p.name AS product_name, p.category AS product_category, t.rev AS revenue_exact,
         round(t.rev, 2) AS total_revenue, CAST(t.qty AS BIGINT) AS total_quantity, p.rating AS avg_rating,
         CAST(p.reviews_count AS BIGINT) AS total_reviews
  FROM (SELECT product_id, sum(total_price) AS rev, sum(quantity) AS qty
        FROM fact_sales WHERE product_id IS NOT NULL GROUP BY product_id) t
  JOIN dim_product p USING (product_id)
),
r AS (SELECT *, CAST(rank() OVER (ORDER BY total_reviews DESC) AS BIGINT) AS review_rank
      FROM product_totals WHERE total_reviews IS NOT NULL)
SELECT product_id, product_name, total_reviews, review_rank FROM r WHERE review_rank <= 10
