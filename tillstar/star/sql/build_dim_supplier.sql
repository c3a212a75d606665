SELECT
    dense_rank() OVER (ORDER BY supplier_bk) AS supplier_key,
    supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
    supplier_city, supplier_country,
    supplier_bk
FROM hashed_records
QUALIFY record_id = min(record_id) OVER (PARTITION BY supplier_bk)
