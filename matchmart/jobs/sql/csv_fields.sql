-- Every delivered record with its unquoted fields; null if the record is broken.
SELECT file_id, record_no,
       CASE WHEN array_to_string(pieces, '') = ',' || record_text THEN [
           CASE WHEN piece LIKE ',"%' THEN replace(piece[3:-2], '""', '"')
                ELSE nullif(piece[2:], '') END
           FOR piece IN pieces
       ] END AS fields
FROM (
    SELECT *, regexp_extract_all(',' || record_text, ',("([^"]|"")*"|[^",\r\n]*)') AS pieces
    FROM picks_csv
)
