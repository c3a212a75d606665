SELECT
    month_start AS sale_month,
    date_trunc('month', received_at)::DATE AS arrival_month,
    count(*) AS record_count,
    round(sum(amount), 2)::DOUBLE AS revenue,
    max(received_at::DATE - sale_date)::INTEGER AS max_delay_days
FROM record_sales
GROUP BY ALL
