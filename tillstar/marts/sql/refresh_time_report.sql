SELECT * EXCLUDE (scope)
FROM time_reports
WHERE scope = 'both'
