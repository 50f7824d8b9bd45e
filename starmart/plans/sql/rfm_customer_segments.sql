-- Recency, frequency and monetary scores per customer.
WITH c AS (
  SELECT f.customer_id, max(d.full_date) AS last, count(*) AS frequency, CAST(sum(f.total_price) AS DECIMAL(18,2)) AS monetary
  FROM fact_sales f JOIN dim_date d USING (date_id) WHERE f.customer_id IS NOT NULL GROUP BY f.customer_id
), b AS (
  SELECT *, CAST(date_diff('day', last, max(last) OVER ()) AS INTEGER) AS recency_days, count(*) OVER () AS n FROM c
), r AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency ASC) AS fr,
         rank() OVER (ORDER BY monetary ASC NULLS FIRST) AS mr
  FROM b
)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM r
