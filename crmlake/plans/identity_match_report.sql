-- How CRM users resolve to product users.
WITH snapshot_users_typed AS (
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
o AS (
  SELECT CASE WHEN u.userid__c IS NULL OR u.userid__c = '' THEN 'no_userid'
              WHEN (SELECT count(*) FROM product_users p WHERE p.UserID = u.userid__c) >= 2 THEN 'multiple'
              WHEN (SELECT count(*) FROM product_users p WHERE p.UserID = u.userid__c) = 1 THEN 'matched'
              WHEN EXISTS (SELECT 1 FROM product_users p WHERE upper(trim(p.UserID)) = upper(trim(u.userid__c))) THEN 'case_mismatch'
              ELSE 'unmatched' END AS outcome
  FROM snapshot_users u
)
SELECT outcome, count(*) AS users FROM o GROUP BY 1
