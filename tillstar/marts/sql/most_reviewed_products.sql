SELECT
    product_key, product_name, product_category, avg_rating, review_count, total_units_sold,
    row_number() OVER (ORDER BY review_count DESC NULLS LAST, product_key) AS review_rank
FROM report_product_quality
QUALIFY review_rank <= 10
