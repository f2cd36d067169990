SELECT * EXCLUDE (faults),
       array_to_string(list_filter(faults, lambda fault: fault LIKE '%accepted_range'), ',') AS reasons
FROM bar_faults
WHERE reasons <> ''
