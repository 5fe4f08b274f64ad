-- The lowest id that each customer reaches through shared details, and how many reach it.
-- uses: customer_dimension
WITH RECURSIVE links AS (
    SELECT a.customer_id AS source, b.customer_id AS target
    FROM customer_dimension AS a
    JOIN customer_dimension AS b USING (email)
    WHERE contains(email, '@')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM customer_dimension AS a
    JOIN customer_dimension AS b USING (full_name, date_of_birth, postal_code)
    WHERE full_name <> '' AND postal_code <> ''
),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM customer_dimension
    UNION
    SELECT customer_id, target FROM reached JOIN links ON other_id = source
)
SELECT customer_id, min(other_id) AS person_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
