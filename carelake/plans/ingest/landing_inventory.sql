SELECT *, is_empty: size_bytes = 0
FROM (
    SELECT source: 'landed_csv', path: file_path, arrived_at: landed_at, size_bytes: strlen(content)
    FROM landed_csv
    UNION ALL
    SELECT 'report_pages', page_path, fetched_at, strlen(body) FROM report_pages
    UNION ALL
    SELECT 'payment_exports', download_url, published_at, octet_length(content) FROM payment_exports
)
