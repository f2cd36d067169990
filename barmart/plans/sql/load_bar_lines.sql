WITH split AS (
    SELECT line_id, line,
           list_transform(string_split(line, ','), lambda text: nullif(trim(text, ' ' || chr(13)), '')) AS f
    FROM bar_lines
), judged AS (
    SELECT *, CASE
        WHEN coalesce(trim(line, ' ' || chr(13)), '') = '' THEN 'blank'
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN translate(array_to_string(f, ','), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
             = 'symbol,date,open,high,low,close,volume,adjclose' THEN 'header'
        WHEN length(f[1]) > 16 THEN 'bad_symbol'
        WHEN f[2] IS NOT NULL AND (NOT regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             OR f[2] LIKE '0000%' OR try_cast(f[2] AS DATE) IS NULL) THEN 'bad_date'
        WHEN len(list_filter(f[3:8], lambda n: NOT regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?'))) > 0
          OR len(list_filter(f[3:6], lambda n: n IS NOT NULL AND try_cast(n AS DECIMAL(18, 8)) IS NULL)) > 0
          OR len(list_filter(f[7:8], lambda n: n IS NOT NULL AND try_cast(n AS DECIMAL(38, 8)) IS NULL)) > 0
             THEN 'bad_number'
        ELSE 'loaded' END AS status
    FROM split
), kept AS (
    SELECT line_id, status, CASE WHEN status = 'loaded' THEN f END AS f FROM judged
)
SELECT line_id, status, f[1] AS symbol, f[2]::DATE AS date,
       f[3]::DECIMAL(18, 8) AS open, f[4]::DECIMAL(18, 8) AS high,
       f[5]::DECIMAL(18, 8) AS low, f[6]::DECIMAL(18, 8) AS close,
       f[7]::DECIMAL(38, 8) AS volume, f[8]::DECIMAL(38, 8) AS adjclose
FROM kept
