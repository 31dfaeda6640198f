-- Pages that the contact of each case read in the 30 days before it.
WITH contacts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, upper(trim(userid__c)) AS product_user, row_number() OVER (
      PARTITION BY id
      ORDER BY coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST,
        coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST) AS rn
    FROM object_contact
  ) WHERE rn = 1
),
users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, upper(trim(userid__c)) AS product_user, row_number() OVER (
      PARTITION BY id
      ORDER BY coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST,
        coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST) AS rn
    FROM object_user
  ) WHERE rn = 1
),
cases AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT id, contactid,
      coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS created, row_number() OVER (
      PARTITION BY id
      ORDER BY coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST,
        coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) DESC NULLS LAST) AS rn
    FROM object_case
  ) WHERE rn = 1
),
hits AS (
  SELECT userIdLong, hits_page_pagePath AS page_path, fullVisitorId,
    TRY_CAST(regexp_extract(trim(visitId), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS visit,
    TRY_CAST(regexp_extract(trim(hits_hitNumber), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hit,
    make_timestamp(1000 * (TRY_CAST(regexp_extract(trim(visitStartTime), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)::BIGINT * 1000
      + TRY_CAST(regexp_extract(trim(hits_time), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER))) AS read_at
  FROM web_hits
)
SELECT k.id AS caseid, page_path,
  count(DISTINCT (coalesce(visit::VARCHAR, '-'), fullVisitorId, coalesce(hit::VARCHAR, '-'))) AS hits, max(read_at) AS last_read_at
FROM cases k
JOIN contacts c ON c.id = k.contactid
JOIN users u ON u.product_user = c.product_user AND u.product_user <> ''
JOIN hits h ON h.userIdLong = u.id AND read_at BETWEEN created - INTERVAL 720 HOUR AND created
GROUP BY k.id, page_path
