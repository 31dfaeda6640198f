-- Signed-in hits with the user's version of that moment.
WITH typed_hits AS (
  SELECT
    TRY_CAST(regexp_extract(trim(visitId), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS visitId, fullVisitorId,
    TRY_CAST(regexp_extract(trim(hits_hitNumber), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hits_hitNumber, userIdLong,
    make_timestamp((TRY_CAST(regexp_extract(trim(visitStartTime), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS BIGINT) * 1000
      + TRY_CAST(regexp_extract(trim(hits_time), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER)) * 1000) AS hit_at
  FROM web_hits
),
hits AS (
  SELECT DISTINCT ON (visitId, fullVisitorId, hits_hitNumber) * FROM typed_hits
  WHERE visitId IS NOT NULL AND hits_hitNumber IS NOT NULL AND userIdLong IS NOT NULL AND hit_at IS NOT NULL
  ORDER BY visitId, fullVisitorId, hits_hitNumber, hit_at, userIdLong
),
users AS (
  SELECT id, upper(trim(exactidaccount__c)) AS account_guid,
    CASE WHEN lower(trim(isactive)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isactive)) IN ('false','f','n','no','0') THEN false END AS isactive,
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS since,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS loaded
  FROM object_user
),
versions AS (
  SELECT DISTINCT ON (id, since) * FROM users WHERE id IS NOT NULL AND since IS NOT NULL ORDER BY id, since, loaded DESC NULLS LAST
)
SELECT visitId, fullVisitorId, hits_hitNumber, userIdLong, hit_at, since AS user_version_from, account_guid, isactive
FROM hits h
ASOF LEFT JOIN versions v ON h.userIdLong = v.id AND h.hit_at >= v.since
