-- Searches per Amsterdam week (from Monday) and normalised keyword.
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
s AS (SELECT CAST(timezone('Europe/Amsterdam', timezone('UTC', make_timestamp((CAST(visitStartTime AS BIGINT) * 1000 + hits_time) * 1000))) AS DATE) AS d, nullif(lower(regexp_replace(regexp_replace(hits_page_searchKeyword, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[\s\p{Z}]+', ' ', 'g')), '') AS keyword FROM deduped)
SELECT CAST(date_trunc('week', d) AS DATE) AS week_start, keyword, count(*) AS searches
FROM s WHERE d IS NOT NULL AND keyword IS NOT NULL GROUP BY 1, 2
