SELECT symbol, date, volume, (frame[15] + frame[16])::DOUBLE / 2 AS median_volume,
       volume::DOUBLE / median_volume AS ratio
FROM (
    SELECT *, list_sort(list(volume) OVER earlier) AS frame
    FROM bars
    WHERE volume > 0
    WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
WHERE len(frame) = 30 AND 2 * volume > 5 * (frame[15] + frame[16])
