-- Sales dated after the product's expiry date.
SELECT f.product_id, p.expiry_date, count(*) AS expired_sales, min(d.full_date) AS first_sale_after,
       max(d.full_date) AS last_sale_after, CAST(round(sum(f.total_price), 2) AS DOUBLE) AS revenue
FROM fact_sales f JOIN dim_product p USING (product_id) JOIN dim_date d USING (date_id)
WHERE p.expiry_date IS NOT NULL AND d.full_date > p.expiry_date
GROUP BY f.product_id, p.expiry_date
