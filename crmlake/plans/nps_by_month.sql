-- Net promoter score per UTC month from the given flags.
WITH snapshot_surveys_typed AS (
  SELECT * EXCLUDE (ingestionyear, ingestionmonth, ingestionday) REPLACE (
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lastmodifieddate,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS etlinserttime,
    coalesce(timezone('UTC', try_strptime(trim(lastactivitydate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastactivitydate), '%Y-%m-%d %H:%M:%S')) AS lastactivitydate,
    coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS createddate,
    TRY_CAST(regexp_extract(trim(answer_1__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS answer_1__c,
    TRY_CAST(regexp_extract(trim(answer_2__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS answer_2__c,
    TRY_CAST(regexp_extract(trim(answer_3__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS answer_3__c,
    TRY_CAST(regexp_extract(trim(answer_4__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS answer_4__c,
    TRY_CAST(regexp_extract(trim(answer_5__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS answer_5__c,
    TRY_CAST(regexp_extract(trim(answer_6__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS answer_6__c,
    TRY_CAST(regexp_extract(trim(answer_7__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS answer_7__c,
    TRY_CAST(regexp_extract(trim(new_answer_1__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS new_answer_1__c,
    TRY_CAST(regexp_extract(trim(new_answer_4__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS new_answer_4__c,
    CASE WHEN regexp_full_match(trim(average_a1_a4__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(average_a1_a4__c), '[fFdD]$', '') AS FLOAT) END AS average_a1_a4__c,
    CASE WHEN regexp_full_match(trim(average_a4_7__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(average_a4_7__c), '[fFdD]$', '') AS FLOAT) END AS average_a4_7__c,
    CASE WHEN regexp_full_match(trim(converted_answer_1__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_1__c), '[fFdD]$', '') AS FLOAT) END AS converted_answer_1__c,
    CASE WHEN regexp_full_match(trim(converted_answer_2__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_2__c), '[fFdD]$', '') AS FLOAT) END AS converted_answer_2__c,
    CASE WHEN regexp_full_match(trim(converted_answer_3__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_3__c), '[fFdD]$', '') AS FLOAT) END AS converted_answer_3__c,
    CASE WHEN regexp_full_match(trim(converted_answer_4__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_4__c), '[fFdD]$', '') AS FLOAT) END AS converted_answer_4__c,
    CASE WHEN regexp_full_match(trim(converted_answer_5__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_5__c), '[fFdD]$', '') AS FLOAT) END AS converted_answer_5__c,
    CASE WHEN regexp_full_match(trim(converted_answer_6__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_6__c), '[fFdD]$', '') AS FLOAT) END AS converted_answer_6__c,
    CASE WHEN regexp_full_match(trim(converted_answer_7__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_7__c), '[fFdD]$', '') AS FLOAT) END AS converted_answer_7__c,
    CASE WHEN regexp_full_match(trim(new_converted_answer_1__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(new_converted_answer_1__c), '[fFdD]$', '') AS FLOAT) END AS new_converted_answer_1__c,
    CASE WHEN regexp_full_match(trim(new_converted_answer_4__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(new_converted_answer_4__c), '[fFdD]$', '') AS FLOAT) END AS new_converted_answer_4__c,
    CASE WHEN lower(trim(detractor__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(detractor__c)) IN ('false','f','n','no','0') THEN false END AS detractor__c,
    CASE WHEN lower(trim(isdeleted)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isdeleted)) IN ('false','f','n','no','0') THEN false END AS isdeleted,
    CASE WHEN lower(trim(promoter__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(promoter__c)) IN ('false','f','n','no','0') THEN false END AS promoter__c
  ) FROM object_survey
),
snapshot_surveys AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_surveys_typed
  ) WHERE rn = 1
),
live AS (SELECT * FROM snapshot_surveys WHERE isdeleted IS NOT TRUE)
SELECT CAST(date_trunc('month', createddate) AS DATE) AS month, count(*) AS responses,
       count(*) FILTER (WHERE promoter__c) AS promoters, count(*) FILTER (WHERE detractor__c) AS detractors,
       100.0 * (count(*) FILTER (WHERE promoter__c) - count(*) FILTER (WHERE detractor__c)) / count(*) AS nps
FROM live WHERE createddate IS NOT NULL AND promoter__c IS NOT NULL AND detractor__c IS NOT NULL GROUP BY 1
