-- uses: clean_reports, holiday_calendar
SELECT
    sale_date,
    coalesce(code, '0') AS calendar_code,
    count(*) AS n_stores,
    count(*) FILTER (state_holiday != '0') AS n_flagged,
    count(*) FILTER (state_holiday != coalesce(code, '0')) AS n_differing,
    count(*) FILTER (is_open = 0) AS n_closed
FROM clean_reports
LEFT JOIN holiday_calendar ON holiday_date = sale_date
GROUP BY sale_date, code
HAVING code IS NOT NULL OR n_flagged > 0
