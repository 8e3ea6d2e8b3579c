-- The forecast days with their actual units and those of the last training week's same weekday.
WITH daily AS (
    SELECT category, sale_date, sum(quantity)::BIGINT AS units FROM labelled_items GROUP BY ALL
), wanted AS (
    SELECT DISTINCT category, DATE '2025-06-17' + ahead::INT AS sale_date,
        DATE '2025-06-10' + (ahead % 7)::INT AS same_weekday
    FROM daily, range(14) days (ahead)
    WHERE daily.sale_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-16'
)
SELECT w.category, w.sale_date, coalesce(a.units, 0) AS actual_units, coalesce(n.units, 0) AS naive_units
FROM wanted w
LEFT JOIN daily a ON (a.category, a.sale_date) = (w.category, w.sale_date)
LEFT JOIN daily n ON (n.category, n.sale_date) = (w.category, w.same_weekday)
