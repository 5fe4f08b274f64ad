-- Every raw customer row, cleansed, with its original values in the struct raw.
SELECT
    * REPLACE (
        trim(
            array_to_string(
                list_transform(
                    string_split(full_name, ' '), lambda word: upper(word[1]) || lower(word[2:])
                ),
                ' '
            ),
            ' '
        ) AS full_name,
        CASE
            WHEN gender IN ('M', 'Male') THEN 'MALE'
            WHEN gender IN ('F', 'Female') THEN 'FEMALE'
            ELSE 'UNKNOWN'
        END AS gender,
        lower(trim(email, ' ')) AS email
    ),
    original AS raw
FROM customers_raw AS original
