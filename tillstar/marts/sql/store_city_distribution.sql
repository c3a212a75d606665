SELECT DISTINCT store_city, store_country, city_revenue, country_revenue
FROM report_store_sales
