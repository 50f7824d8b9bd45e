-- Customer ids that share an e-mail address or a whole name, directly or through others.
WITH RECURSIVE known AS MATERIALIZED (
  SELECT sale_customer_id AS id, nullif(lower(trim(customer_email, ' ')), '') AS mail, nullif(lower(trim(customer_first_name, ' ')), '') AS first,
         nullif(lower(trim(customer_last_name, ' ')), '') AS last, nullif(lower(trim(customer_postal_code, ' ')), '') AS code
  FROM {flat_sales} WHERE sale_customer_id IS NOT NULL
), linked AS MATERIALIZED (
  SELECT DISTINCT a.id, b.id AS other FROM known a JOIN known b ON a.mail = b.mail
  UNION SELECT id, id FROM known
  UNION SELECT a.id, b.id FROM known a JOIN known b ON a.first = b.first AND a.last = b.last AND a.code = b.code
), reached AS (
  SELECT id, other FROM linked
  UNION SELECT r.id, l.other FROM reached r JOIN linked l ON l.id = r.other
), people AS (SELECT id, min(other) AS person FROM reached GROUP BY id)
SELECT id AS customer_id, person AS person_id, count(*) OVER (PARTITION BY person) AS ids_of_person FROM people
