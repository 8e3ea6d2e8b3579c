SELECT * FROM mart_order_status_daily
