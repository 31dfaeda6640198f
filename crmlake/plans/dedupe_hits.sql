-- Typed web hits, one per parsed (visitId, fullVisitorId, hits_hitNumber).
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
)
SELECT * FROM deduped
