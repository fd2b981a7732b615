-- uses: panels
SELECT * EXCLUDE (feed) FROM panels WHERE feed = 'history'
