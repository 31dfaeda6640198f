-- Extract rows loaded after a newer version of the same record, per CRM table.
SELECT 'object_case' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_case) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_case) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
UNION ALL
SELECT 'object_account' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_account) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_account) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
UNION ALL
SELECT 'object_casecomment' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_casecomment) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_casecomment) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
UNION ALL
SELECT 'object_user' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_user) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_user) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
UNION ALL
SELECT 'object_recordtype' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_recordtype) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_recordtype) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
UNION ALL
SELECT 'object_contact' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_contact) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_contact) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
UNION ALL
SELECT 'object_topic' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_topic) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_topic) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
UNION ALL
SELECT 'object_topicassignment' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_topicassignment) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_topicassignment) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
UNION ALL
SELECT 'object_survey' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_survey) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_survey) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
UNION ALL
SELECT 'object_webactivity' AS table_name, count(*) AS late_rows, count(DISTINCT id) AS ids_affected,
  max((epoch_us(eti) - epoch_us(lmd)) / 3600e6) AS max_delay_hours
FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_webactivity) r
WHERE id IS NOT NULL AND lmd IS NOT NULL AND eti IS NOT NULL AND EXISTS (
  SELECT 1 FROM (SELECT id, coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS lmd, coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS eti FROM object_webactivity) s
  WHERE s.id = r.id AND s.lmd > r.lmd AND s.eti < r.eti)
