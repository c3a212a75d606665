WITH dated AS (SELECT * FROM dwh_fact LEFT JOIN dwh_date USING (date_key)),
matched AS (
    SELECT
        refund.fact_sale_key,
        refund.sale_date AS return_date,
        -refund.sale_quantity::BIGINT AS returned_units,
        purchase.fact_sale_key AS purchase_key,
        (refund.sale_date - purchase.sale_date)::INTEGER AS days_since_purchase,
        purchase.sale_quantity AS bought
    FROM dated AS refund
    LEFT JOIN dated AS purchase
        ON purchase.sale_customer_id = refund.sale_customer_id
        AND purchase.sale_product_id = refund.sale_product_id
        AND purchase.sale_date <= refund.sale_date
        AND purchase.sale_quantity > 0
    WHERE refund.sale_quantity < 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY refund.fact_sale_key
        ORDER BY purchase.sale_date DESC, purchase.fact_sale_key DESC
    )
)
SELECT
    * EXCLUDE (bought),
    sum(returned_units) OVER (PARTITION BY purchase_key) > bought AS over_returned
FROM matched
