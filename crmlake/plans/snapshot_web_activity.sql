-- Current state per cleaned id of object_webactivity, every column trimmed.
WITH snapshot_web_activity_typed AS (
  SELECT
    upper(trim(id)) AS id,
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lastmodifieddate,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS etlinserttime,
    trim(name) AS name,
    trim(account__c) AS account__c,
    trim(contact__c) AS contact__c,
    trim(page_url__c) AS page_url__c,
    trim(visits__c) AS visits__c,
    coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS createddate,
    coalesce(timezone('UTC', try_strptime(trim(lastreferenceddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastreferenceddate), '%Y-%m-%d %H:%M:%S')) AS lastreferenceddate,
    coalesce(timezone('UTC', try_strptime(trim(lastvieweddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastvieweddate), '%Y-%m-%d %H:%M:%S')) AS lastvieweddate,
    CASE WHEN lower(trim(isdeleted)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isdeleted)) IN ('false','f','n','no','0') THEN false END AS isdeleted,
    CASE WHEN lower(trim(isprobablyaccountant__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isprobablyaccountant__c)) IN ('false','f','n','no','0') THEN false END AS isprobablyaccountant__c
  FROM object_webactivity
),
snapshot_web_activity AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_web_activity_typed
  ) WHERE rn = 1
)
SELECT * FROM snapshot_web_activity
