SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key, full_date,
    year(full_date)::INTEGER AS year, 'Q' || quarter(full_date) AS quarter,
    month(full_date)::INTEGER AS month, strftime(full_date, '%b') AS month_name,
    strftime(full_date, '%Y-%m') AS year_month, (dayofweek(full_date) + 1)::INTEGER AS day_of_week,
    isodow(full_date) >= 6 AS is_weekend, (year(full_date) // 10 * 10) || 's' AS decade
FROM calendar_days
