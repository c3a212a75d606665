-- DuckDB's levenshtein counts bytes, so the letters of each pair first get a byte apiece.
WITH named AS (
    SELECT *, string_split(lower(customer_first_name || ' ' || customer_last_name), '') AS letters
    FROM dwh_customer
),
pairs AS (
    SELECT a.customer_key AS key_a, b.customer_key AS key_b, a.letters AS one, b.letters AS other
    FROM named AS a JOIN named AS b USING (customer_country, customer_postal_code)
    WHERE key_a < key_b AND one IS NOT NULL AND other IS NOT NULL
)
SELECT
    key_a,
    key_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN one], ''),
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN other], '')
    )::INTEGER AS name_distance
FROM (SELECT *, list_sort(list_distinct(one || other)) AS alphabet FROM pairs)
WHERE name_distance <= 2
