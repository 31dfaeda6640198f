-- Closed current cases per community topic with mean hours to close.
WITH snapshot_topic_assignments_typed AS (
  SELECT * EXCLUDE (ingestionyear, ingestionmonth, ingestionday) REPLACE (
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lastmodifieddate,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS etlinserttime,
    coalesce(timezone('UTC', try_strptime(trim(systemmodstamp), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(systemmodstamp), '%Y-%m-%d %H:%M:%S')) AS systemmodstamp,
    coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS createddate,
    CASE WHEN lower(trim(isdeleted)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isdeleted)) IN ('false','f','n','no','0') THEN false END AS isdeleted
  ) FROM object_topicassignment
),
snapshot_topic_assignments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_topic_assignments_typed
  ) WHERE rn = 1
),
snapshot_topics_typed AS (
  SELECT * EXCLUDE (ingestionyear, ingestionmonth, ingestionday) REPLACE (
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lastmodifieddate,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS etlinserttime,
    coalesce(timezone('UTC', try_strptime(trim(systemmodstamp), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(systemmodstamp), '%Y-%m-%d %H:%M:%S')) AS systemmodstamp,
    coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS createddate,
    TRY_CAST(regexp_extract(trim(talkingabout), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS talkingabout
  ) FROM object_topic
),
snapshot_topics AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_topics_typed
  ) WHERE rn = 1
),
live AS (SELECT * FROM snapshot_topic_assignments WHERE isdeleted IS NOT TRUE AND upper(trim(entitytype)) = 'CASE'),
snapshot_cases_typed AS (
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
tags AS (SELECT DISTINCT topicid, entityid FROM live WHERE topicid IS NOT NULL AND entityid IS NOT NULL),
closed AS (SELECT id, (epoch_us(closeddate) - epoch_us(createddate)) / 3600e6 AS hours FROM snapshot_cases WHERE createddate IS NOT NULL AND closeddate IS NOT NULL)
SELECT t.topicid AS topic_id, n.name AS topic_name, count(*) AS closed_cases, avg(c.hours) AS avg_hours
FROM tags t JOIN closed c ON c.id = t.entityid LEFT JOIN snapshot_topics n ON n.id = t.topicid
GROUP BY t.topicid, n.name
