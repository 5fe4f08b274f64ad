-- Customers with one birth date and postal code whose names are at most two edits apart.
-- DuckDB counts edits in bytes, so each pair's characters are first given one-byte codes.
-- uses: customer_dimension
WITH named AS (
    SELECT customer_id, date_of_birth, postal_code, string_split(lower(full_name), '') AS letters
    FROM customer_dimension
    WHERE full_name <> '' AND postal_code <> ''
),
pairs AS (
    SELECT
        a.customer_id AS customer_id_a,
        b.customer_id AS customer_id_b,
        a.letters AS letters_a,
        b.letters AS letters_b,
        list_distinct(a.letters || b.letters) AS alphabet
    FROM named AS a
    JOIN named AS b USING (date_of_birth, postal_code)
    WHERE a.customer_id < b.customer_id
)
SELECT
    customer_id_a,
    customer_id_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '')
    )::INT AS name_distance
FROM pairs
WHERE name_distance <= 2
