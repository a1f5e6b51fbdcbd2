-- Every workbook cell read both as a production report date and as a rail update date.
WITH cleaned AS (
    SELECT *, trim(regexp_replace(cell_text, '[\s\v\x85\pZ]+', ' ', 'g')) AS tidy_text,
           regexp_replace(tidy_text, '(?i)\b(\d{1,2})(st|nd|rd|th)\b', '\1', 'g') AS words,
           [words, regexp_extract(words, '\d{4}[-/]\d{1,2}[-/]\d{1,2}'),
            regexp_extract(words, '[A-Za-z]+ \d{1,2},? \d{4}'),
            regexp_extract(words, '\d{1,2} [A-Za-z]+ \d{4}')] AS candidates,
           TRY_CAST(regexp_extract(words, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS serial,
           regexp_extract(words, '^(\d{4}-\d\d-\d\d)[T ](\d\d:\d\d(?::\d\d)?)(?:Z|([+-]\d\d:\d\d))?$',
                          ['day', 'clock', 'zone']) AS iso
    FROM sheet_cells
), readings AS (
    SELECT *, [CASE WHEN regexp_matches(text, '^\d{4}\D|\D\d{4}$') AND NOT contains(text, '0000')
                    THEN try_strptime(text, ['%Y-%m-%d', '%Y/%m/%d', '%B %d, %Y', '%b %d, %Y', '%d %B %Y', '%d %b %Y'])
               END FOR text IN candidates] AS plain,
           try_strptime(iso.day || ' ' || iso.clock, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
               - TRY_CAST(IF(iso.zone = '', '00:00', ltrim(iso.zone, '+')) || ':00' AS INTERVAL) AS stamped
    FROM cleaned
)
SELECT delivery_id, sheet, row_no, col_no, cell_text, tidy_text,
       candidates[2] || candidates[3] || candidates[4] <> '' AS has_fragment,
       timezone('UTC', coalesce(
           CASE WHEN serial BETWEEN 1 AND 99999 THEN TIMESTAMP '1899-12-30' + to_seconds(round(serial * 86400)) END,
           stamped, plain[1], plain[2], plain[3])) AS report_date,
       timezone('UTC', coalesce(stamped, plain[1], plain[2], plain[3], plain[4])) AS update_date
FROM readings
