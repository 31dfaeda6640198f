-- Cases new or changed between the snapshots as of 2024-01-01 and 2024-07-01.
WITH snapshot_cases_typed AS (
  SELECT * EXCLUDE (ingestionyear, ingestionmonth, ingestionday) REPLACE (
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lastmodifieddate,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS etlinserttime,
    coalesce(timezone('UTC', try_strptime(trim(closeddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(closeddate), '%Y-%m-%d %H:%M:%S')) AS closeddate,
    coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS createddate,
    coalesce(timezone('UTC', try_strptime(trim(lastreferenceddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastreferenceddate), '%Y-%m-%d %H:%M:%S')) AS lastreferenceddate,
    coalesce(timezone('UTC', try_strptime(trim(lastvieweddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastvieweddate), '%Y-%m-%d %H:%M:%S')) AS lastvieweddate,
    coalesce(timezone('UTC', try_strptime(trim(date_time_answered__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(date_time_answered__c), '%Y-%m-%d %H:%M:%S')) AS date_time_answered__c,
    coalesce(timezone('UTC', try_strptime(trim(enddate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(enddate__c), '%Y-%m-%d %H:%M:%S')) AS enddate__c,
    coalesce(timezone('UTC', try_strptime(trim(exact_creation_date__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(exact_creation_date__c), '%Y-%m-%d %H:%M:%S')) AS exact_creation_date__c,
    coalesce(timezone('UTC', try_strptime(trim(planned_end_date__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(planned_end_date__c), '%Y-%m-%d %H:%M:%S')) AS planned_end_date__c,
    coalesce(timezone('UTC', try_strptime(trim(startdate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(startdate__c), '%Y-%m-%d %H:%M:%S')) AS startdate__c,
    coalesce(timezone('UTC', try_strptime(trim(start_date__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(start_date__c), '%Y-%m-%d %H:%M:%S')) AS start_date__c,
    coalesce(timezone('UTC', try_strptime(trim(date_time_reopened__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(date_time_reopened__c), '%Y-%m-%d %H:%M:%S')) AS date_time_reopened__c,
    CASE WHEN lower(trim(isclosed)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isclosed)) IN ('false','f','n','no','0') THEN false END AS isclosed,
    CASE WHEN lower(trim(isdeleted)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isdeleted)) IN ('false','f','n','no','0') THEN false END AS isdeleted,
    CASE WHEN lower(trim(isescalated)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isescalated)) IN ('false','f','n','no','0') THEN false END AS isescalated,
    CASE WHEN lower(trim(call_me_back__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(call_me_back__c)) IN ('false','f','n','no','0') THEN false END AS call_me_back__c,
    CASE WHEN lower(trim(x2nd_line_help__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(x2nd_line_help__c)) IN ('false','f','n','no','0') THEN false END AS x2nd_line_help__c,
    TRY_CAST(regexp_extract(trim(number_of_times_reopened__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS number_of_times_reopened__c,
    upper(trim(exact_id__c)) AS exact_id__c
  ) FROM object_case
),
t1 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_cases_typed WHERE etlinserttime <= TIMESTAMP '2024-01-01 00:00:00'
  ) WHERE rn = 1
),
t2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_cases_typed WHERE etlinserttime <= TIMESTAMP '2024-07-01 00:00:00'
  ) WHERE rn = 1
)
SELECT b.id, CASE WHEN NOT EXISTS (SELECT 1 FROM t1 a WHERE a.id IS NOT DISTINCT FROM b.id) THEN 'inserted' ELSE 'updated' END AS change_type
FROM t2 b
WHERE NOT EXISTS (
  SELECT 1 FROM t1 a WHERE a.id IS NOT DISTINCT FROM b.id
   AND a.lastmodifieddate IS NOT DISTINCT FROM b.lastmodifieddate AND a.casenumber IS NOT DISTINCT FROM b.casenumber AND a.status IS NOT DISTINCT FROM b.status AND a.isclosed IS NOT DISTINCT FROM b.isclosed AND a.closeddate IS NOT DISTINCT FROM b.closeddate AND a.createddate IS NOT DISTINCT FROM b.createddate AND a.date_time_answered__c IS NOT DISTINCT FROM b.date_time_answered__c AND a.date_time_reopened__c IS NOT DISTINCT FROM b.date_time_reopened__c AND a.lastreferenceddate IS NOT DISTINCT FROM b.lastreferenceddate AND a.lastvieweddate IS NOT DISTINCT FROM b.lastvieweddate AND a.enddate__c IS NOT DISTINCT FROM b.enddate__c AND a.exact_creation_date__c IS NOT DISTINCT FROM b.exact_creation_date__c AND a.planned_end_date__c IS NOT DISTINCT FROM b.planned_end_date__c AND a.startdate__c IS NOT DISTINCT FROM b.startdate__c AND a.start_date__c IS NOT DISTINCT FROM b.start_date__c AND a.isdeleted IS NOT DISTINCT FROM b.isdeleted AND a.isescalated IS NOT DISTINCT FROM b.isescalated AND a.call_me_back__c IS NOT DISTINCT FROM b.call_me_back__c AND a.x2nd_line_help__c IS NOT DISTINCT FROM b.x2nd_line_help__c AND a.exact_id__c IS NOT DISTINCT FROM b.exact_id__c AND a.number_of_times_reopened__c IS NOT DISTINCT FROM b.number_of_times_reopened__c AND a.account_hosting_environment__c IS NOT DISTINCT FROM b.account_hosting_environment__c AND a.origin IS NOT DISTINCT FROM b.origin AND a.type IS NOT DISTINCT FROM b.type AND a.main_reason__c IS NOT DISTINCT FROM b.main_reason__c AND a.sub_reason__c IS NOT DISTINCT FROM b.sub_reason__c AND a.subject IS NOT DISTINCT FROM b.subject AND a.description IS NOT DISTINCT FROM b.description AND a.solution__c IS NOT DISTINCT FROM b.solution__c AND a.owner_role__c IS NOT DISTINCT FROM b.owner_role__c AND a.priority IS NOT DISTINCT FROM b.priority AND a.reason_complaint__c IS NOT DISTINCT FROM b.reason_complaint__c AND a.sub_reason_complaint__c IS NOT DISTINCT FROM b.sub_reason_complaint__c AND a.ownerid IS NOT DISTINCT FROM b.ownerid AND a.accountid IS NOT DISTINCT FROM b.accountid AND a.contactid IS NOT DISTINCT FROM b.contactid AND a.recordtypeid IS NOT DISTINCT FROM b.recordtypeid
)
