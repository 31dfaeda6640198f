-- Cases answered or closed after their deadline, per record type and owner.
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
snapshot_cases AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_cases_typed
  ) WHERE rn = 1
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
snapshot_record_types_typed AS (
  SELECT * EXCLUDE (ingestionyear, ingestionmonth, ingestionday) REPLACE (
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lastmodifieddate,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS etlinserttime,
    coalesce(timezone('UTC', try_strptime(trim(systemmodstamp), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(systemmodstamp), '%Y-%m-%d %H:%M:%S')) AS systemmodstamp,
    CASE WHEN lower(trim(isactive)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isactive)) IN ('false','f','n','no','0') THEN false END AS isactive
  ) FROM object_recordtype
),
snapshot_record_types AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_record_types_typed
  ) WHERE rn = 1
),
support_cases AS (
  SELECT c.id AS caseid, c.casenumber, c.account_hosting_environment__c AS environment, c.origin,
         c.createddate, c.closeddate, c.type, c.main_reason__c AS main_reason, c.sub_reason__c AS sub_reason,
         c.subject, c.description, c.solution__c AS solution, c.x2nd_line_help__c AS second_line_support,
         c.date_time_reopened__c AS reopen_date, c.date_time_answered__c AS answered_date,
         c.owner_role__c AS case_owner_role, c.number_of_times_reopened__c AS number_of_times_reopened, c.status,
         c.reason_complaint__c AS main_reason_complaint, c.sub_reason_complaint__c AS sub_reason_complaint,
         c.ownerid, c.accountid, c.contactid, c.recordtypeid,
         u.name AS case_owner, u.alias AS case_owner_alias, r.name AS case_record_type,
         timezone('Europe/Amsterdam', timezone('UTC', c.createddate)) AS opened_date,
         CAST(timezone('Europe/Amsterdam', timezone('UTC', c.createddate)) AS DATE) AS opened_datetime,
         timezone('Europe/Amsterdam', timezone('UTC', c.closeddate)) AS closed_date,
         CAST(timezone('Europe/Amsterdam', timezone('UTC', c.closeddate)) AS DATE) AS closed_datetime
  FROM snapshot_cases c
  LEFT JOIN snapshot_users u ON c.ownerid = u.id
  LEFT JOIN snapshot_record_types r ON c.recordtypeid = r.id
),
late AS (
  SELECT *, coalesce(answered_date > createddate + INTERVAL 24 HOUR, false) AS a,
         coalesce(closeddate > createddate + INTERVAL 168 HOUR, false) AS c
  FROM support_cases
)
SELECT recordtypeid, ownerid, any_value(case_record_type) AS case_record_type, any_value(case_owner) AS case_owner,
       count(*) AS cases, count(*) FILTER (a) AS answered_late, count(*) FILTER (c) AS closed_late,
       count(*) FILTER (a OR c) AS breaches
FROM late GROUP BY recordtypeid, ownerid
