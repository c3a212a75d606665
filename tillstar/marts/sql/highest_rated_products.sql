SELECT *
FROM report_product_quality
WHERE highest_rating_rank <= 10
