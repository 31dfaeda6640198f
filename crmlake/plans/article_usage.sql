-- Reads, rating and review date of published articles.
WITH articles AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY
      coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST,
      coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST) AS rn
    FROM object_knowledgearticleversion
  ) WHERE rn = 1 AND publishstatus = 'Online'
),
hits AS (
  SELECT DISTINCT hits_page_pagePathLevel4 AS page, TRY_CAST(regexp_extract(trim(visitId), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS visit, fullVisitorId, TRY_CAST(regexp_extract(trim(hits_hitNumber), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hit
  FROM web_hits WHERE hits_page_pagePathLevel3 = '/articles/'
),
pages AS (
  SELECT page, count(*) AS hits, count(DISTINCT fullVisitorId) AS visitors FROM hits GROUP BY page
)
SELECT id, title, TRY_CAST(regexp_extract(trim(viewcount__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT) AS view_count,
       CASE WHEN regexp_full_match(trim(averagerating__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(averagerating__c) AS DOUBLE) END AS average_rating,
       CAST(try_strptime(trim(nextreviewdate__c), ['%Y-%m-%d', '%Y-%m']) AS DATE) AS next_review,
       coalesce(hits, 0) AS hits, coalesce(visitors, 0) AS visitors
FROM articles LEFT JOIN pages ON page = '/' || urlname
