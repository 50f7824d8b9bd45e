-- Per month: lines with quantity, unit price and total; lines recorded below
-- (discounted) or above (surcharged) quantity times unit price; the money
-- given away; and the discounted share.
WITH m AS (
  SELECT d.year, d.month, count(*) AS priced_lines,
         count(*) FILTER (WHERE f.total_price < f.quantity * f.unit_price) AS discounted_lines,
         count(*) FILTER (WHERE f.total_price > f.quantity * f.unit_price) AS surcharged_lines,
         sum(f.quantity * f.unit_price - f.total_price) FILTER (WHERE f.total_price < f.quantity * f.unit_price) AS given
  FROM fact_sales f JOIN dim_date d USING (date_id)
  WHERE f.quantity IS NOT NULL AND f.unit_price IS NOT NULL AND f.total_price IS NOT NULL
  GROUP BY d.year, d.month
)
SELECT year, month, priced_lines, discounted_lines, surcharged_lines,
       CAST(round(coalesce(given, 0), 2) AS DOUBLE) AS discount_amount,
       CAST(discounted_lines AS DOUBLE) / CAST(priced_lines AS DOUBLE) AS discounted_share
FROM m
