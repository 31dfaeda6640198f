-- Hits of a visitor at most 30 minutes apart, as one session.
WITH parsed AS (
  SELECT fullVisitorId, hits_page_pagePath AS page,
    TRY_CAST(regexp_extract(trim(visitId), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS visit,
    TRY_CAST(regexp_extract(trim(hits_hitNumber), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hit,
    TRY_CAST(regexp_extract(trim(visitStartTime), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)::BIGINT * 1000
      + TRY_CAST(regexp_extract(trim(hits_time), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS ms
  FROM web_hits
),
gaps AS (
  SELECT *, ms - lag(ms) OVER (PARTITION BY fullVisitorId ORDER BY ms) AS gap
  FROM parsed WHERE ms IS NOT NULL AND fullVisitorId IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE gap > 1800000) OVER (PARTITION BY fullVisitorId ORDER BY ms) AS session FROM gaps
)
SELECT fullVisitorId, make_timestamp(min(ms) * 1000) AS session_start, make_timestamp(max(ms) * 1000) AS session_end,
  count(DISTINCT (coalesce(visit::VARCHAR, '-'), coalesce(hit::VARCHAR, '-'))) AS hits, count(DISTINCT page) AS pages
FROM numbered GROUP BY fullVisitorId, session
