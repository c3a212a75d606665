SELECT * EXCLUDE (highest_rating_rank, rating_sales_correlation)
FROM report_product_quality
WHERE lowest_rating_rank <= 10
