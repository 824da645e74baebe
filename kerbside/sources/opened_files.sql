-- Every delivered file with the list of its records, which is null if the file is broken.
SELECT feed_id, file_name, received_at,
    CASE WHEN json_type(document) <> 'OBJECT' OR document IS NULL THEN NULL
         WHEN coalesce(json_type(document, '$.sensordata'), 'NULL') = 'NULL' THEN []
         WHEN json_type(document, '$.sensordata') = 'ARRAY'
          AND list_has_all(['OBJECT'], json_type(document, '$.sensordata[*]'))
         THEN json_extract(document, '$.sensordata[*]')
    END AS records
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM delivery_files)
