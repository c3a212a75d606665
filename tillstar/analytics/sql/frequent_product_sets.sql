WITH RECURSIVE total AS (
    SELECT count(DISTINCT basket) FROM basket_items
),
occurrences AS (
    SELECT basket, [item] AS items FROM basket_items
    UNION ALL
    SELECT basket, list_append(items, item)
    FROM occurrences JOIN basket_items USING (basket)
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item) >= greatest(3, ceil((FROM total) / 10000))
)
SELECT
    array_to_string(items, ',') AS product_ids,
    len(items)::INTEGER AS set_size,
    count(*) AS basket_count,
    basket_count / (FROM total) AS support
FROM occurrences
WHERE len(items) > 1
GROUP BY items
