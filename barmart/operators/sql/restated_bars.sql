SELECT * EXCLUDE (scope, date_key) FROM restated WHERE scope = 'rows'
