-- Revenue, units and orders per supplier and product category, with the
-- category's share of the supplier's revenue.
WITH per_category AS (
  SELECT f.supplier_id, p.category AS product_category,
         sum(f.total_price) AS rev, CAST(sum(f.quantity) AS BIGINT) AS units, count(f.sale_id) AS orders
  FROM fact_sales f JOIN dim_product p USING (product_id)
  WHERE f.supplier_id IS NOT NULL
  GROUP BY f.supplier_id, p.category
)
SELECT c.supplier_id, s.name AS supplier_name, c.product_category,
       CAST(round(c.rev, 2) AS DOUBLE) AS revenue, c.units, c.orders,
       CAST(c.rev AS DOUBLE) / CAST(sum(c.rev) OVER (PARTITION BY c.supplier_id) AS DOUBLE) AS revenue_share
FROM per_category c JOIN dim_supplier s USING (supplier_id)
