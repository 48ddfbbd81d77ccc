-- Delivered quality files with their size in UTF-8 bytes.
SELECT file_path AS file, CAST(octet_length(encode(content)) AS BIGINT) AS size, landed_at
FROM landed_files WHERE regexp_matches(file_path, '^landing/network_quality/.*\.csv$')
