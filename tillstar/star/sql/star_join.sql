SELECT *
FROM dwh_fact
LEFT JOIN dwh_date USING (date_key)
LEFT JOIN dwh_customer USING (customer_key)
LEFT JOIN dwh_product USING (product_key)
LEFT JOIN dwh_store USING (store_key)
LEFT JOIN dwh_supplier USING (supplier_key)
