-- One row per changed row of the shop's database; `doc` is its record as JSON.
WITH images AS (
    SELECT * EXCLUDE (row_images), unnest(row_images) AS image,
           (generate_subscripts(row_images, 1) - 1)::INT AS row_pos
    FROM (SELECT DISTINCT * FROM change_entries)
    WHERE db_name = 'shop' AND entry_type = 'ROWDATA' AND table_name IS NOT NULL
      AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
), cells AS (
    SELECT seq, row_pos, place, cell.name AS name, cell.value AS value
    FROM (SELECT seq, row_pos, unnest(image) AS cell, generate_subscripts(image, 1) AS place FROM images)
    WHERE cell.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq, row_pos, cell.name ORDER BY place DESC) = 1
), records AS (
    SELECT seq, row_pos, to_json(map(list(name ORDER BY place), list(value ORDER BY place))) AS doc
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT images.*, coalesce(records.doc, '{}') AS doc, records.doc ->> 'id' AS id,
       TRY_CAST(regexp_extract(
           records.doc ->> if(table_name = 'order_info', 'total_amount', 'order_price'),
           '^-?[0-9]{1,12}(\.[0-9]{1,2})?$'
       ) AS DECIMAL(18, 2)) AS amount,
       TRY_CAST(records.doc ->> 'create_time' AS TIMESTAMP) AS created,
       table_name = 'order_info' AND event_type = 'INSERT' AND id IS NOT NULL AND amount IS NOT NULL
           AND strftime(created, '%Y-%m-%d %H:%M:%S') = (records.doc ->> 'create_time') AS is_booking
FROM images LEFT JOIN records USING (seq, row_pos)
WHERE image IS NOT NULL
