-- uses: delivered_fields
SELECT file_name, field, lower(regexp_replace(text, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')) AS name
FROM delivered_fields
WHERE record = 0
