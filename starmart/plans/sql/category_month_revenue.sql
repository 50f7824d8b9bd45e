-- Revenue, units and orders per product category and month.
SELECT p.category AS product_category, CAST(d.year AS INTEGER) AS year, CAST(d.month AS INTEGER) AS month,
       CAST(round(sum(f.total_price), 2) AS DOUBLE) AS revenue, CAST(sum(f.quantity) AS BIGINT) AS units,
       count(f.sale_id) AS orders
FROM fact_sales f JOIN dim_product p USING (product_id) JOIN dim_date d USING (date_id)
GROUP BY ALL
