SELECT * EXCLUDE (scope) FROM merged_fact WHERE scope = 'date_key'
