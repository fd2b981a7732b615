-- uses: counting_reports
SELECT * EXCLUDE (feed, source, iso_weekday, note) FROM counting_reports WHERE feed = 'history'
