-- Pricing requests with their dates typed; null unless real and written yyyy-MM-dd.
SELECT request_id, loc_id, requested_at,
       CASE WHEN regexp_full_match(date_from, '\d{4}-\d\d-\d\d') THEN try_cast(date_from AS DATE) END AS date_from,
       CASE WHEN regexp_full_match(date_to, '\d{4}-\d\d-\d\d') THEN try_cast(date_to AS DATE) END AS date_to
FROM pricing_requests
