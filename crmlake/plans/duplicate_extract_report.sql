-- Rows, exact repeats, reloads, distinct ids and ids loaded more than once per CRM extract.
SELECT 'object_case' AS table_name, (SELECT count(*) FROM object_case) AS rows,
  (SELECT count(*) FROM object_case) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_case)) AS exact_repeats,
  (SELECT count(*) FROM object_case) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_case)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_case) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_case GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
UNION ALL
SELECT 'object_account' AS table_name, (SELECT count(*) FROM object_account) AS rows,
  (SELECT count(*) FROM object_account) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_account)) AS exact_repeats,
  (SELECT count(*) FROM object_account) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_account)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_account) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_account GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
UNION ALL
SELECT 'object_casecomment' AS table_name, (SELECT count(*) FROM object_casecomment) AS rows,
  (SELECT count(*) FROM object_casecomment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_casecomment)) AS exact_repeats,
  (SELECT count(*) FROM object_casecomment) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_casecomment)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_casecomment) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_casecomment GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
UNION ALL
SELECT 'object_user' AS table_name, (SELECT count(*) FROM object_user) AS rows,
  (SELECT count(*) FROM object_user) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_user)) AS exact_repeats,
  (SELECT count(*) FROM object_user) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_user)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_user) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_user GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
UNION ALL
SELECT 'object_recordtype' AS table_name, (SELECT count(*) FROM object_recordtype) AS rows,
  (SELECT count(*) FROM object_recordtype) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_recordtype)) AS exact_repeats,
  (SELECT count(*) FROM object_recordtype) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_recordtype)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_recordtype) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_recordtype GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
UNION ALL
SELECT 'object_contact' AS table_name, (SELECT count(*) FROM object_contact) AS rows,
  (SELECT count(*) FROM object_contact) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_contact)) AS exact_repeats,
  (SELECT count(*) FROM object_contact) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_contact)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_contact) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_contact GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
UNION ALL
SELECT 'object_topic' AS table_name, (SELECT count(*) FROM object_topic) AS rows,
  (SELECT count(*) FROM object_topic) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_topic)) AS exact_repeats,
  (SELECT count(*) FROM object_topic) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_topic)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_topic) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_topic GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
UNION ALL
SELECT 'object_topicassignment' AS table_name, (SELECT count(*) FROM object_topicassignment) AS rows,
  (SELECT count(*) FROM object_topicassignment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_topicassignment)) AS exact_repeats,
  (SELECT count(*) FROM object_topicassignment) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_topicassignment)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_topicassignment) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_topicassignment GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
UNION ALL
SELECT 'object_survey' AS table_name, (SELECT count(*) FROM object_survey) AS rows,
  (SELECT count(*) FROM object_survey) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_survey)) AS exact_repeats,
  (SELECT count(*) FROM object_survey) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_survey)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_survey) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_survey GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
UNION ALL
SELECT 'object_webactivity' AS table_name, (SELECT count(*) FROM object_webactivity) AS rows,
  (SELECT count(*) FROM object_webactivity) - (SELECT count(*) FROM (SELECT DISTINCT * FROM object_webactivity)) AS exact_repeats,
  (SELECT count(*) FROM object_webactivity) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (etlinserttime, ingestionyear, ingestionmonth, ingestionday) FROM object_webactivity)) AS reloads,
  (SELECT count(DISTINCT id) + max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) FROM object_webactivity) AS distinct_ids,
  (SELECT count(*) FROM (SELECT id FROM object_webactivity GROUP BY id HAVING count(*) > 1)) AS multi_row_ids
