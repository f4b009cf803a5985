-- uses: delivered_headers
SELECT file_name, field::INT AS field, name FROM delivered_headers
