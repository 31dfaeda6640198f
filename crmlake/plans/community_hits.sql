-- Deduplicated hits with UTC and Amsterdam times, tied to CRM users and product accounts.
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
snapshot_users_typed AS (
  SELECT * EXCLUDE (ingestionyear, ingestionmonth, ingestionday) REPLACE (
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lastmodifieddate,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS etlinserttime,
    upper(trim(userid__c)) AS userid__c,
    upper(trim(exactidaccount__c)) AS exactidaccount__c
  ) FROM object_user
),
snapshot_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_users_typed
  ) WHERE rn = 1
),
community_hits AS (
  SELECT h.userIdLong, make_timestamp((CAST(visitStartTime AS BIGINT) * 1000 + hits_time) * 1000) AS visitStartTimeUTC, timezone('Europe/Amsterdam', timezone('UTC', make_timestamp((CAST(visitStartTime AS BIGINT) * 1000 + hits_time) * 1000))) AS visitStartTimeCET,
         CAST(timezone('Europe/Amsterdam', timezone('UTC', make_timestamp((CAST(visitStartTime AS BIGINT) * 1000 + hits_time) * 1000))) AS DATE) AS visitStartDateCET,
         h.visitId, h.hits_hitNumber, h.totals_hits, h.totals_pageviews, h.totals_timeOnSite, h.hits_page_pagePath,
         h.hits_page_hostname, h.hits_page_pageTitle, h.hits_page_searchKeyword, h.hits_page_searchCategory,
         h.hits_page_pagePathLevel4, h.hits_eventInfo_eventCategory, h.hits_eventInfo_eventAction,
         h.hits_eventInfo_eventLabel, h.hits_eventInfo_eventValue, u.userid__c AS EOLUserID, p.AccountID, p.Environment,
         h.hits_time, h.hits_page_pagePathLevel3
  FROM deduped h JOIN snapshot_users u ON h.userIdLong = u.id JOIN product_users p ON u.userid__c = p.UserID
)
SELECT * FROM community_hits
