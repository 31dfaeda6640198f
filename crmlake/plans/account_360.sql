-- Contacts, cases, surveys, web activities and product users per current account.
WITH snapshot_accounts_typed AS (
  SELECT * EXCLUDE (ingestionyear, ingestionmonth, ingestionday) REPLACE (
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lastmodifieddate,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS etlinserttime,
    coalesce(timezone('UTC', try_strptime(trim(enddate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(enddate__c), '%Y-%m-%d %H:%M:%S')) AS enddate__c,
    CASE WHEN lower(trim(controlledrelease__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(controlledrelease__c)) IN ('false','f','n','no','0') THEN false END AS controlledrelease__c,
    CASE WHEN lower(trim(ispartner)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(ispartner)) IN ('false','f','n','no','0') THEN false END AS ispartner,
    CASE WHEN lower(trim(active__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(active__c)) IN ('false','f','n','no','0') THEN false END AS active__c,
    upper(trim(exact_id__c)) AS exact_id__c,
    round(CASE WHEN regexp_full_match(trim(contract_value__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(contract_value__c), '[fFdD]$', '') AS FLOAT) END, 2)::FLOAT AS contract_value__c
  ) FROM object_account
),
snapshot_accounts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC NULLS LAST, etlinserttime DESC NULLS LAST) AS rn
    FROM snapshot_accounts_typed
  ) WHERE rn = 1
),
snapshot_contacts_typed AS (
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
snapshot_surveys_typed AS (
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
snapshot_web_activity_typed AS (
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
SELECT a.id AS accountid,
  (SELECT count(*) FROM snapshot_contacts x WHERE x.accountid = a.id) AS contacts,
  (SELECT count(*) FROM snapshot_cases x WHERE x.accountid = a.id) AS cases,
  (SELECT count(*) FROM snapshot_surveys x WHERE x.account__c = a.id) AS surveys,
  (SELECT count(*) FROM snapshot_web_activity x WHERE trim(x.account__c) = a.id) AS web_activities,
  (SELECT count(*) FROM product_users p WHERE upper(trim(p.AccountID)) = a.exact_id__c) AS product_users
FROM snapshot_accounts a
