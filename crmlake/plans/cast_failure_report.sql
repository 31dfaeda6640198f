-- Per table and parsed column: present raw values, and those that fail to parse.
SELECT 'object_case' AS table_name, 'lastmodifieddate' AS column_name, count(lastmodifieddate) AS non_null, count(*) FILTER (WHERE lastmodifieddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'etlinserttime' AS column_name, count(etlinserttime) AS non_null, count(*) FILTER (WHERE etlinserttime IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'closeddate' AS column_name, count(closeddate) AS non_null, count(*) FILTER (WHERE closeddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(closeddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(closeddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'createddate' AS column_name, count(createddate) AS non_null, count(*) FILTER (WHERE createddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'lastreferenceddate' AS column_name, count(lastreferenceddate) AS non_null, count(*) FILTER (WHERE lastreferenceddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastreferenceddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastreferenceddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'lastvieweddate' AS column_name, count(lastvieweddate) AS non_null, count(*) FILTER (WHERE lastvieweddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastvieweddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastvieweddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'date_time_answered__c' AS column_name, count(date_time_answered__c) AS non_null, count(*) FILTER (WHERE date_time_answered__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(date_time_answered__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(date_time_answered__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'enddate__c' AS column_name, count(enddate__c) AS non_null, count(*) FILTER (WHERE enddate__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(enddate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(enddate__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'exact_creation_date__c' AS column_name, count(exact_creation_date__c) AS non_null, count(*) FILTER (WHERE exact_creation_date__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(exact_creation_date__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(exact_creation_date__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'planned_end_date__c' AS column_name, count(planned_end_date__c) AS non_null, count(*) FILTER (WHERE planned_end_date__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(planned_end_date__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(planned_end_date__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'startdate__c' AS column_name, count(startdate__c) AS non_null, count(*) FILTER (WHERE startdate__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(startdate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(startdate__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'start_date__c' AS column_name, count(start_date__c) AS non_null, count(*) FILTER (WHERE start_date__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(start_date__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(start_date__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'date_time_reopened__c' AS column_name, count(date_time_reopened__c) AS non_null, count(*) FILTER (WHERE date_time_reopened__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(date_time_reopened__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(date_time_reopened__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'isclosed' AS column_name, count(isclosed) AS non_null, count(*) FILTER (WHERE isclosed IS NOT NULL AND CASE WHEN lower(trim(isclosed)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isclosed)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'isdeleted' AS column_name, count(isdeleted) AS non_null, count(*) FILTER (WHERE isdeleted IS NOT NULL AND CASE WHEN lower(trim(isdeleted)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isdeleted)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'isescalated' AS column_name, count(isescalated) AS non_null, count(*) FILTER (WHERE isescalated IS NOT NULL AND CASE WHEN lower(trim(isescalated)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isescalated)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'call_me_back__c' AS column_name, count(call_me_back__c) AS non_null, count(*) FILTER (WHERE call_me_back__c IS NOT NULL AND CASE WHEN lower(trim(call_me_back__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(call_me_back__c)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'x2nd_line_help__c' AS column_name, count(x2nd_line_help__c) AS non_null, count(*) FILTER (WHERE x2nd_line_help__c IS NOT NULL AND CASE WHEN lower(trim(x2nd_line_help__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(x2nd_line_help__c)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_case' AS table_name, 'number_of_times_reopened__c' AS column_name, count(number_of_times_reopened__c) AS non_null, count(*) FILTER (WHERE number_of_times_reopened__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(number_of_times_reopened__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_case
UNION ALL SELECT 'object_account' AS table_name, 'lastmodifieddate' AS column_name, count(lastmodifieddate) AS non_null, count(*) FILTER (WHERE lastmodifieddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_account
UNION ALL SELECT 'object_account' AS table_name, 'etlinserttime' AS column_name, count(etlinserttime) AS non_null, count(*) FILTER (WHERE etlinserttime IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_account
UNION ALL SELECT 'object_account' AS table_name, 'enddate__c' AS column_name, count(enddate__c) AS non_null, count(*) FILTER (WHERE enddate__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(enddate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(enddate__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_account
UNION ALL SELECT 'object_account' AS table_name, 'controlledrelease__c' AS column_name, count(controlledrelease__c) AS non_null, count(*) FILTER (WHERE controlledrelease__c IS NOT NULL AND CASE WHEN lower(trim(controlledrelease__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(controlledrelease__c)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_account
UNION ALL SELECT 'object_account' AS table_name, 'ispartner' AS column_name, count(ispartner) AS non_null, count(*) FILTER (WHERE ispartner IS NOT NULL AND CASE WHEN lower(trim(ispartner)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(ispartner)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_account
UNION ALL SELECT 'object_account' AS table_name, 'active__c' AS column_name, count(active__c) AS non_null, count(*) FILTER (WHERE active__c IS NOT NULL AND CASE WHEN lower(trim(active__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(active__c)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_account
UNION ALL SELECT 'object_account' AS table_name, 'contract_value__c' AS column_name, count(contract_value__c) AS non_null, count(*) FILTER (WHERE contract_value__c IS NOT NULL AND round(CASE WHEN regexp_full_match(trim(contract_value__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(contract_value__c), '[fFdD]$', '') AS FLOAT) END, 2)::FLOAT IS NULL) AS failures FROM object_account
UNION ALL SELECT 'object_casecomment' AS table_name, 'lastmodifieddate' AS column_name, count(lastmodifieddate) AS non_null, count(*) FILTER (WHERE lastmodifieddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_casecomment
UNION ALL SELECT 'object_casecomment' AS table_name, 'etlinserttime' AS column_name, count(etlinserttime) AS non_null, count(*) FILTER (WHERE etlinserttime IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_casecomment
UNION ALL SELECT 'object_casecomment' AS table_name, 'createddate' AS column_name, count(createddate) AS non_null, count(*) FILTER (WHERE createddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_casecomment
UNION ALL SELECT 'object_user' AS table_name, 'lastmodifieddate' AS column_name, count(lastmodifieddate) AS non_null, count(*) FILTER (WHERE lastmodifieddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_user
UNION ALL SELECT 'object_user' AS table_name, 'etlinserttime' AS column_name, count(etlinserttime) AS non_null, count(*) FILTER (WHERE etlinserttime IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_user
UNION ALL SELECT 'object_recordtype' AS table_name, 'lastmodifieddate' AS column_name, count(lastmodifieddate) AS non_null, count(*) FILTER (WHERE lastmodifieddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_recordtype
UNION ALL SELECT 'object_recordtype' AS table_name, 'etlinserttime' AS column_name, count(etlinserttime) AS non_null, count(*) FILTER (WHERE etlinserttime IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_recordtype
UNION ALL SELECT 'object_recordtype' AS table_name, 'systemmodstamp' AS column_name, count(systemmodstamp) AS non_null, count(*) FILTER (WHERE systemmodstamp IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(systemmodstamp), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(systemmodstamp), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_recordtype
UNION ALL SELECT 'object_recordtype' AS table_name, 'isactive' AS column_name, count(isactive) AS non_null, count(*) FILTER (WHERE isactive IS NOT NULL AND CASE WHEN lower(trim(isactive)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isactive)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_recordtype
UNION ALL SELECT 'object_contact' AS table_name, 'lastmodifieddate' AS column_name, count(lastmodifieddate) AS non_null, count(*) FILTER (WHERE lastmodifieddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'etlinserttime' AS column_name, count(etlinserttime) AS non_null, count(*) FILTER (WHERE etlinserttime IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'createddate' AS column_name, count(createddate) AS non_null, count(*) FILTER (WHERE createddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'lastactivitydate' AS column_name, count(lastactivitydate) AS non_null, count(*) FILTER (WHERE lastactivitydate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastactivitydate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastactivitydate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'lastcurequestdate' AS column_name, count(lastcurequestdate) AS non_null, count(*) FILTER (WHERE lastcurequestdate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastcurequestdate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastcurequestdate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'lastcuupdatedate' AS column_name, count(lastcuupdatedate) AS non_null, count(*) FILTER (WHERE lastcuupdatedate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastcuupdatedate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastcuupdatedate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'lastvieweddate' AS column_name, count(lastvieweddate) AS non_null, count(*) FILTER (WHERE lastvieweddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastvieweddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastvieweddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'startdate__c' AS column_name, count(startdate__c) AS non_null, count(*) FILTER (WHERE startdate__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(startdate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(startdate__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'enddate__c' AS column_name, count(enddate__c) AS non_null, count(*) FILTER (WHERE enddate__c IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(enddate__c), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(enddate__c), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'isdeleted' AS column_name, count(isdeleted) AS non_null, count(*) FILTER (WHERE isdeleted IS NOT NULL AND CASE WHEN lower(trim(isdeleted)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isdeleted)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_contact' AS table_name, 'isemailbounced' AS column_name, count(isemailbounced) AS non_null, count(*) FILTER (WHERE isemailbounced IS NOT NULL AND CASE WHEN lower(trim(isemailbounced)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isemailbounced)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_contact
UNION ALL SELECT 'object_topic' AS table_name, 'lastmodifieddate' AS column_name, count(lastmodifieddate) AS non_null, count(*) FILTER (WHERE lastmodifieddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_topic
UNION ALL SELECT 'object_topic' AS table_name, 'etlinserttime' AS column_name, count(etlinserttime) AS non_null, count(*) FILTER (WHERE etlinserttime IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_topic
UNION ALL SELECT 'object_topic' AS table_name, 'systemmodstamp' AS column_name, count(systemmodstamp) AS non_null, count(*) FILTER (WHERE systemmodstamp IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(systemmodstamp), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(systemmodstamp), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_topic
UNION ALL SELECT 'object_topic' AS table_name, 'createddate' AS column_name, count(createddate) AS non_null, count(*) FILTER (WHERE createddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_topic
UNION ALL SELECT 'object_topic' AS table_name, 'talkingabout' AS column_name, count(talkingabout) AS non_null, count(*) FILTER (WHERE talkingabout IS NOT NULL AND TRY_CAST(regexp_extract(trim(talkingabout), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_topic
UNION ALL SELECT 'object_topicassignment' AS table_name, 'lastmodifieddate' AS column_name, count(lastmodifieddate) AS non_null, count(*) FILTER (WHERE lastmodifieddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_topicassignment
UNION ALL SELECT 'object_topicassignment' AS table_name, 'etlinserttime' AS column_name, count(etlinserttime) AS non_null, count(*) FILTER (WHERE etlinserttime IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_topicassignment
UNION ALL SELECT 'object_topicassignment' AS table_name, 'systemmodstamp' AS column_name, count(systemmodstamp) AS non_null, count(*) FILTER (WHERE systemmodstamp IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(systemmodstamp), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(systemmodstamp), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_topicassignment
UNION ALL SELECT 'object_topicassignment' AS table_name, 'createddate' AS column_name, count(createddate) AS non_null, count(*) FILTER (WHERE createddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_topicassignment
UNION ALL SELECT 'object_topicassignment' AS table_name, 'isdeleted' AS column_name, count(isdeleted) AS non_null, count(*) FILTER (WHERE isdeleted IS NOT NULL AND CASE WHEN lower(trim(isdeleted)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isdeleted)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_topicassignment
UNION ALL SELECT 'object_survey' AS table_name, 'lastmodifieddate' AS column_name, count(lastmodifieddate) AS non_null, count(*) FILTER (WHERE lastmodifieddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'etlinserttime' AS column_name, count(etlinserttime) AS non_null, count(*) FILTER (WHERE etlinserttime IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'lastactivitydate' AS column_name, count(lastactivitydate) AS non_null, count(*) FILTER (WHERE lastactivitydate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(lastactivitydate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastactivitydate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'createddate' AS column_name, count(createddate) AS non_null, count(*) FILTER (WHERE createddate IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'answer_1__c' AS column_name, count(answer_1__c) AS non_null, count(*) FILTER (WHERE answer_1__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(answer_1__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'answer_2__c' AS column_name, count(answer_2__c) AS non_null, count(*) FILTER (WHERE answer_2__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(answer_2__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'answer_3__c' AS column_name, count(answer_3__c) AS non_null, count(*) FILTER (WHERE answer_3__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(answer_3__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'answer_4__c' AS column_name, count(answer_4__c) AS non_null, count(*) FILTER (WHERE answer_4__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(answer_4__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'answer_5__c' AS column_name, count(answer_5__c) AS non_null, count(*) FILTER (WHERE answer_5__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(answer_5__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'answer_6__c' AS column_name, count(answer_6__c) AS non_null, count(*) FILTER (WHERE answer_6__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(answer_6__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'answer_7__c' AS column_name, count(answer_7__c) AS non_null, count(*) FILTER (WHERE answer_7__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(answer_7__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'new_answer_1__c' AS column_name, count(new_answer_1__c) AS non_null, count(*) FILTER (WHERE new_answer_1__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(new_answer_1__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'new_answer_4__c' AS column_name, count(new_answer_4__c) AS non_null, count(*) FILTER (WHERE new_answer_4__c IS NOT NULL AND TRY_CAST(regexp_extract(trim(new_answer_4__c), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'average_a1_a4__c' AS column_name, count(average_a1_a4__c) AS non_null, count(*) FILTER (WHERE average_a1_a4__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(average_a1_a4__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(average_a1_a4__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'average_a4_7__c' AS column_name, count(average_a4_7__c) AS non_null, count(*) FILTER (WHERE average_a4_7__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(average_a4_7__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(average_a4_7__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'converted_answer_1__c' AS column_name, count(converted_answer_1__c) AS non_null, count(*) FILTER (WHERE converted_answer_1__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(converted_answer_1__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_1__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'converted_answer_2__c' AS column_name, count(converted_answer_2__c) AS non_null, count(*) FILTER (WHERE converted_answer_2__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(converted_answer_2__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_2__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'converted_answer_3__c' AS column_name, count(converted_answer_3__c) AS non_null, count(*) FILTER (WHERE converted_answer_3__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(converted_answer_3__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_3__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'converted_answer_4__c' AS column_name, count(converted_answer_4__c) AS non_null, count(*) FILTER (WHERE converted_answer_4__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(converted_answer_4__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_4__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'converted_answer_5__c' AS column_name, count(converted_answer_5__c) AS non_null, count(*) FILTER (WHERE converted_answer_5__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(converted_answer_5__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_5__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'converted_answer_6__c' AS column_name, count(converted_answer_6__c) AS non_null, count(*) FILTER (WHERE converted_answer_6__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(converted_answer_6__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_6__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'converted_answer_7__c' AS column_name, count(converted_answer_7__c) AS non_null, count(*) FILTER (WHERE converted_answer_7__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(converted_answer_7__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(converted_answer_7__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'new_converted_answer_1__c' AS column_name, count(new_converted_answer_1__c) AS non_null, count(*) FILTER (WHERE new_converted_answer_1__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(new_converted_answer_1__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(new_converted_answer_1__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'new_converted_answer_4__c' AS column_name, count(new_converted_answer_4__c) AS non_null, count(*) FILTER (WHERE new_converted_answer_4__c IS NOT NULL AND CASE WHEN regexp_full_match(trim(new_converted_answer_4__c), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN TRY_CAST(regexp_replace(trim(new_converted_answer_4__c), '[fFdD]$', '') AS FLOAT) END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'detractor__c' AS column_name, count(detractor__c) AS non_null, count(*) FILTER (WHERE detractor__c IS NOT NULL AND CASE WHEN lower(trim(detractor__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(detractor__c)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'isdeleted' AS column_name, count(isdeleted) AS non_null, count(*) FILTER (WHERE isdeleted IS NOT NULL AND CASE WHEN lower(trim(isdeleted)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(isdeleted)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_survey' AS table_name, 'promoter__c' AS column_name, count(promoter__c) AS non_null, count(*) FILTER (WHERE promoter__c IS NOT NULL AND CASE WHEN lower(trim(promoter__c)) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(promoter__c)) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_survey
UNION ALL SELECT 'object_webactivity' AS table_name, 'createddate' AS column_name, count(trim(createddate)) AS non_null, count(*) FILTER (WHERE trim(createddate) IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(trim(createddate)), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(trim(createddate)), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_webactivity
UNION ALL SELECT 'object_webactivity' AS table_name, 'lastmodifieddate' AS column_name, count(trim(lastmodifieddate)) AS non_null, count(*) FILTER (WHERE trim(lastmodifieddate) IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(trim(lastmodifieddate)), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(trim(lastmodifieddate)), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_webactivity
UNION ALL SELECT 'object_webactivity' AS table_name, 'lastreferenceddate' AS column_name, count(trim(lastreferenceddate)) AS non_null, count(*) FILTER (WHERE trim(lastreferenceddate) IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(trim(lastreferenceddate)), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(trim(lastreferenceddate)), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_webactivity
UNION ALL SELECT 'object_webactivity' AS table_name, 'lastvieweddate' AS column_name, count(trim(lastvieweddate)) AS non_null, count(*) FILTER (WHERE trim(lastvieweddate) IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(trim(lastvieweddate)), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(trim(lastvieweddate)), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_webactivity
UNION ALL SELECT 'object_webactivity' AS table_name, 'etlinserttime' AS column_name, count(trim(etlinserttime)) AS non_null, count(*) FILTER (WHERE trim(etlinserttime) IS NOT NULL AND coalesce(timezone('UTC', try_strptime(trim(trim(etlinserttime)), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(trim(etlinserttime)), '%Y-%m-%d %H:%M:%S')) IS NULL) AS failures FROM object_webactivity
UNION ALL SELECT 'object_webactivity' AS table_name, 'isdeleted' AS column_name, count(trim(isdeleted)) AS non_null, count(*) FILTER (WHERE trim(isdeleted) IS NOT NULL AND CASE WHEN lower(trim(trim(isdeleted))) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(trim(isdeleted))) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_webactivity
UNION ALL SELECT 'object_webactivity' AS table_name, 'isprobablyaccountant__c' AS column_name, count(trim(isprobablyaccountant__c)) AS non_null, count(*) FILTER (WHERE trim(isprobablyaccountant__c) IS NOT NULL AND CASE WHEN lower(trim(trim(isprobablyaccountant__c))) IN ('true','t','y','yes','1') THEN true WHEN lower(trim(trim(isprobablyaccountant__c))) IN ('false','f','n','no','0') THEN false END IS NULL) AS failures FROM object_webactivity
UNION ALL SELECT 'web_hits' AS table_name, 'visitId' AS column_name, count(visitId) AS non_null, count(*) FILTER (WHERE visitId IS NOT NULL AND TRY_CAST(regexp_extract(trim(visitId), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM web_hits
UNION ALL SELECT 'web_hits' AS table_name, 'visitStartTime' AS column_name, count(visitStartTime) AS non_null, count(*) FILTER (WHERE visitStartTime IS NOT NULL AND TRY_CAST(regexp_extract(trim(visitStartTime), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM web_hits
UNION ALL SELECT 'web_hits' AS table_name, 'hits_hitNumber' AS column_name, count(hits_hitNumber) AS non_null, count(*) FILTER (WHERE hits_hitNumber IS NOT NULL AND TRY_CAST(regexp_extract(trim(hits_hitNumber), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM web_hits
UNION ALL SELECT 'web_hits' AS table_name, 'totals_hits' AS column_name, count(totals_hits) AS non_null, count(*) FILTER (WHERE totals_hits IS NOT NULL AND TRY_CAST(regexp_extract(trim(totals_hits), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM web_hits
UNION ALL SELECT 'web_hits' AS table_name, 'totals_pageviews' AS column_name, count(totals_pageviews) AS non_null, count(*) FILTER (WHERE totals_pageviews IS NOT NULL AND TRY_CAST(regexp_extract(trim(totals_pageviews), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM web_hits
UNION ALL SELECT 'web_hits' AS table_name, 'totals_timeOnSite' AS column_name, count(totals_timeOnSite) AS non_null, count(*) FILTER (WHERE totals_timeOnSite IS NOT NULL AND TRY_CAST(regexp_extract(trim(totals_timeOnSite), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM web_hits
UNION ALL SELECT 'web_hits' AS table_name, 'hits_eventInfo_eventValue' AS column_name, count(hits_eventInfo_eventValue) AS non_null, count(*) FILTER (WHERE hits_eventInfo_eventValue IS NOT NULL AND TRY_CAST(regexp_extract(trim(hits_eventInfo_eventValue), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM web_hits
UNION ALL SELECT 'web_hits' AS table_name, 'hits_time' AS column_name, count(hits_time) AS non_null, count(*) FILTER (WHERE hits_time IS NOT NULL AND TRY_CAST(regexp_extract(trim(hits_time), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) IS NULL) AS failures FROM web_hits
