-- uses: clean_reports
-- Easter by the anonymous Gregorian algorithm.
SELECT holiday.day AS holiday_date, holiday.code AS code, holiday.name AS holiday_name
FROM (
    SELECT unnest([
        {'day': make_date(y, 1, 1), 'code': 'a', 'name': 'New Year'},
        {'day': make_date(y, 5, 1), 'code': 'a', 'name': 'Labour Day'},
        {'day': make_date(y, 10, 3), 'code': 'a', 'name': 'German Unity Day'},
        {'day': make_date(y, 12, 25), 'code': 'c', 'name': 'Christmas Day'},
        {'day': make_date(y, 12, 26), 'code': 'c', 'name': 'Second Christmas Day'},
        {'day': easter - 2, 'code': 'b', 'name': 'Good Friday'},
        {'day': easter + 1, 'code': 'b', 'name': 'Easter Monday'},
        {'day': easter + 39, 'code': 'b', 'name': 'Ascension Day'},
        {'day': easter + 50, 'code': 'b', 'name': 'Whit Monday'}
    ]) AS holiday
    FROM (
        SELECT
            y,
            y // 100 AS century,
            (19 * (y % 19) + century - century // 4 - (century - (century + 8) // 25 + 1) // 3 + 15) % 30 AS moon,
            (32 + 2 * (century % 4) + 2 * (y % 100 // 4) - moon - y % 4) % 7 AS to_sunday,
            (y % 19 + 11 * moon + 22 * to_sunday) // 451 AS weeks_back,
            make_date(y, 3, 22) + (moon + to_sunday - 7 * weeks_back)::INTEGER AS easter
        FROM (SELECT unnest(range(year(min(sale_date)), year(max(sale_date)) + 3)) AS y FROM clean_reports)
    )
)
QUALIFY row_number() OVER (PARTITION BY holiday.day ORDER BY holiday.code = 'b') = 1
