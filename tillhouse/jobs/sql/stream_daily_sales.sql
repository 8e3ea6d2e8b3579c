SELECT * FROM fct_daily_sales
