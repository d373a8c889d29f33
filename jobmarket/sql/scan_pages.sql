-- Crawled page rows with their text kept only for successful fetches.
SELECT batch_id, page_id, status, CASE WHEN status IN (200, 202) THEN html END AS html, fetched_at
FROM offer_pages
