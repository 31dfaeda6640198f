-- Contacts per account and days since their last activity.
WITH snapshot_contacts_typed AS (
  SELECT * EXCLUDE (ingestionyear, ingestionmonth, ingestionday) REPLACE (
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lastmodifieddate,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS etlinserttime,
    coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS createddate,
    coalesce(timezone('UTC', try_strptime(trim(lastactivitydate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastactivitydate), '%Y-%m-%d %H:%M:%S')) AS lastactivitydate,
    coalesce(timezone('UTC', try_strptime(trim(lastcurequestdate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastcurequestdate), '%Y-%m-%d %H:%M:%S')) AS lastcurequestdate,
    coalesce(timezone('UTC', try_strptime(trim(lastcuupdatedate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastcuupdatedate), '%Y-%m-%d %H:%M:%S')) AS lastcuupdatedate,
    coalesce(timezone('UTC', try_strptime(trim(lastvieweddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastvieweddate), '%Y-%m-%d %H:%M:%S')) AS lastvieweddate,
    coalesce(timezone('UTC', try_strptime(trim(startdate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(startdate__c), '%Y-%m-%d %H:%M:%S')) AS startdate__c,
    coalesce(timezone('UTC', try_strptime(trim(enddate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(enddate__c), '%Y-%m-%d %H:%M:%S')) AS enddate__c,
    CASE WHEN lower(trim(isdeleted)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isdeleted)) IN ('false','f','n','no','0') THEN false END AS isdeleted,
    CASE WHEN lower(trim(isemailbounced)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isemailbounced)) IN ('false','f','n','no','0') THEN false END AS isemailbounced,
    upper(trim(userid__c)) AS userid__c,
    upper(trim(exact_id__c)) AS exact_id__c
  ) FROM object_contact
),
snapshot_contacts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_contacts_typed
  ) WHERE rn = 1
),
aged AS (
  SELECT accountid, date_diff('day', CAST(lastactivitydate AS DATE), DATE '2025-01-01') AS days FROM snapshot_contacts
)
SELECT accountid,
       CASE WHEN days IS NULL THEN 'never' WHEN days <= 30 THEN '0-30' WHEN days <= 90 THEN '31-90'
            WHEN days <= 365 THEN '91-365' ELSE 'over 365' END AS recency,
       count(*) AS contacts, min(days) AS min_days
FROM aged GROUP BY ALL
