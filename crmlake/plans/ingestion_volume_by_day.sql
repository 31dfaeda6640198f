-- Raw rows and distinct ids loaded per CRM table and load date.
SELECT 'object_case' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_case GROUP BY 2
UNION ALL
SELECT 'object_account' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_account GROUP BY 2
UNION ALL
SELECT 'object_casecomment' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_casecomment GROUP BY 2
UNION ALL
SELECT 'object_user' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_user GROUP BY 2
UNION ALL
SELECT 'object_recordtype' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_recordtype GROUP BY 2
UNION ALL
SELECT 'object_contact' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_contact GROUP BY 2
UNION ALL
SELECT 'object_topic' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_topic GROUP BY 2
UNION ALL
SELECT 'object_topicassignment' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_topicassignment GROUP BY 2
UNION ALL
SELECT 'object_survey' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_survey GROUP BY 2
UNION ALL
SELECT 'object_webactivity' AS table_name, TRY_CAST(make_date(ingestionyear, ingestionmonth, ingestionday) AS DATE) AS ingestion_date,
  count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM object_webactivity GROUP BY 2
