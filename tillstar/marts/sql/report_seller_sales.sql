SELECT
    seller_key,
    trim(concat(seller_first_name, ' ', seller_last_name), ' ') AS seller_full_name,
    seller_country,
    revenue::DOUBLE AS total_revenue,
    order_count,
    avg_check,
    row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_key) AS revenue_rank,
    (sum(revenue) OVER (PARTITION BY seller_country))::DOUBLE AS country_revenue
FROM member_totals LEFT JOIN dwh_seller USING (seller_key)
WHERE seller_key IS NOT NULL
