WITH resolved AS (
    SELECT dataset_id, download_url: [
        entry ->> 'downloadURL'
        FOR entry IN json_extract(try_cast(record_json AS json), '$.distribution[*]')
        IF (entry ->> 'mediaType') = 'text/csv'][1]
    FROM dataset_catalog
)
SELECT *, relative_path: replace(download_url, 'https://downloads.payments.example', ''),
       is_fetched: coalesce(download_url IN (SELECT download_url FROM payment_exports), false)
FROM resolved
