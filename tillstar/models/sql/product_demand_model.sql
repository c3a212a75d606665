-- Price is taken out of rating and of units first; what is left of each gives the rating effect.
WITH products AS (
    SELECT product_category, ln(total_units_sold) AS y, ln(product_price) AS p, product_rating AS r
    FROM member_totals JOIN dwh_product USING (product_key)
    WHERE total_units_sold > 0 AND product_price > 0 AND product_rating IS NOT NULL
),
residuals AS (
    SELECT
        *,
        y - p * regr_slope(y, p) OVER category AS y_left,
        r - p * regr_slope(r, p) OVER category AS r_left
    FROM products
    WINDOW category AS (PARTITION BY product_category)
    QUALIFY min(p) OVER category < max(p) OVER category
),
fits AS (
    SELECT
        product_category AS category,
        regr_slope(y_left, r_left) AS rating_effect,
        regr_slope(y, p) - rating_effect * regr_slope(r, p) AS price_effect,
        avg(y) - price_effect * avg(p) - rating_effect * avg(r) AS intercept,
        var_pop(y_left) - rating_effect * covar_pop(y_left, r_left) AS unexplained,
        if(min(y) < max(y), 1 - unexplained / var_pop(y), NULL) AS r_squared
    FROM residuals
    GROUP BY category
    HAVING count(*) >= 10 AND min(r) < max(r) AND var_pop(r_left) > 1e-12 * var_pop(r)
)
SELECT
    product_category, count(*) AS product_count, intercept, price_effect, rating_effect, r_squared
FROM products LEFT JOIN fits ON product_category IS NOT DISTINCT FROM category
GROUP BY ALL
