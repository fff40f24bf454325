SELECT file_id,
       CASE WHEN lower(source_uri) LIKE 'az://%' THEN 'blob' ELSE 'http' END AS kind,
       CASE WHEN body IS NULL THEN 'failed' ELSE 'staged' END AS status,
       coalesce(nullif(regexp_extract(source_uri,
                                      '^[^/]*//[^/?#]*/(?:[^?#]*/)?[^/?#]+(\.[^./?#]+)(?:[?#].*)?$', 1), ''),
                '.csv') AS suffix,
       strlen(body) AS size_bytes,
       sha256(body) AS sha256
FROM feed_files
WHERE regexp_matches(lower(source_uri), '^(https?|az)://')
