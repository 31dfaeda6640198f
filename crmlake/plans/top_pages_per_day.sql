-- The ten most-hit pages of every Amsterdam day.
WITH typed_hits AS (
  SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(visitId), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS visitId,
    TRY_CAST(regexp_extract(trim(visitStartTime), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS visitStartTime,
    TRY_CAST(regexp_extract(trim(hits_hitNumber), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hits_hitNumber,
    TRY_CAST(regexp_extract(trim(totals_hits), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS totals_hits,
    TRY_CAST(regexp_extract(trim(totals_pageviews), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS totals_pageviews,
    TRY_CAST(regexp_extract(trim(totals_timeOnSite), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS totals_timeOnSite,
    TRY_CAST(regexp_extract(trim(hits_eventInfo_eventValue), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hits_eventInfo_eventValue,
    TRY_CAST(regexp_extract(trim(hits_time), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hits_time
  ) FROM web_hits
),
deduped AS (
  SELECT DISTINCT ON (visitId, fullVisitorId, hits_hitNumber) * FROM typed_hits
),
counts AS (
  SELECT CAST(timezone('Europe/Amsterdam', timezone('UTC', make_timestamp((CAST(visitStartTime AS BIGINT) * 1000 + hits_time) * 1000))) AS DATE) AS day, hits_page_pagePath AS page_path, count(*) AS hits
  FROM deduped WHERE make_timestamp((CAST(visitStartTime AS BIGINT) * 1000 + hits_time) * 1000) IS NOT NULL AND hits_page_pagePath IS NOT NULL GROUP BY 1, 2
)
SELECT day, rank, page_path, hits FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, page_path COLLATE "binary" ASC) AS INTEGER) AS rank FROM counts
) WHERE rank <= 10
