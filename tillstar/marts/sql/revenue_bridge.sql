WITH lines AS (
    SELECT
        month_start,
        amount,
        coalesce(try_cast(product_price AS DECIMAL(18, 6)) * sale_quantity::HUGEINT, amount)
            AS listed,
        coalesce(sale_quantity < 0, false) AS is_return
    FROM star_sales
    WHERE sale_total_price IS NOT NULL
),
months AS (
    SELECT
        month_start,
        round(sum(if(is_return, 0, listed)), 2) AS gross,
        round(sum(if(is_return, -amount, 0)), 2) AS refunded,
        round(sum(amount), 2) AS net
    FROM lines
    GROUP BY month_start
)
SELECT
    month_start,
    gross::DOUBLE AS list_value,
    (gross - refunded - net)::DOUBLE AS discounts,
    refunded::DOUBLE AS returns,
    net::DOUBLE AS revenue
FROM months
