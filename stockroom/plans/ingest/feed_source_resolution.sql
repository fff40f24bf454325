WITH parts AS (
    SELECT file_id, source_uri AS uri, coalesce(lower(source_format), 'csv') AS format,
           instr(uri, '://') AS mark,
           CASE WHEN mark > 0 THEN lower(uri[:mark - 1]) END AS scheme,
           regexp_replace(uri[mark + 3:], '(?s)[?#].*', '') AS rest,
           split_part(rest, '/', 1) AS authority,
           rest[length(authority) + 1:] AS uri_path,
           CASE WHEN coalesce(uri, '') = '' THEN 'synthetic'
                WHEN scheme IN ('http', 'https') THEN 'http'
                WHEN scheme = 'az' THEN 'blob'
                WHEN scheme = 'file' OR scheme IS NULL THEN 'local'
                ELSE 'unsupported' END AS kind
    FROM feed_files
)
SELECT file_id, kind, format,
       CASE WHEN kind = 'unsupported' THEN 'unsupported_scheme'
            WHEN kind <> 'synthetic' AND format NOT IN ('csv', 'json', 'parquet') THEN 'unsupported_format'
       END AS error,
       CASE WHEN kind = 'blob' THEN authority END AS container,
       CASE WHEN kind = 'blob' THEN ltrim(uri_path, '/')
            WHEN scheme = 'file' THEN uri_path
            WHEN kind = 'local' THEN uri END AS path,
       CASE WHEN kind = 'synthetic' THEN 'synthetic-generator'
            WHEN scheme IS NULL THEN regexp_replace(uri, '(?s)[?#].*', '')
            ELSE uri[:mark + 2] || split_part(authority, '@', -1) || uri_path END AS logged_uri
FROM parts
