-- uses: counting_reports
SELECT * EXCLUDE (feed, source, received_at) FROM counting_reports WHERE feed = 'history'
