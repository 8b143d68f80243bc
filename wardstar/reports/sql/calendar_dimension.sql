SELECT calendar_date, year(calendar_date)::INTEGER AS year_no,
       quarter(calendar_date)::INTEGER AS quarter_no, month(calendar_date)::INTEGER AS month_no,
       day(calendar_date)::INTEGER AS day_no, date_trunc('month', calendar_date)::DATE AS month_start,
       isodow(calendar_date)::INTEGER AS weekday_no
FROM (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM {{facts_by_role}}
)
