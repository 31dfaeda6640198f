-- Case extract rows that cannot be keyed or ordered, with the first failing reason.
SELECT id, lastmodifieddate, etlinserttime, ingestionyear, ingestionmonth, ingestionday,
  CASE WHEN id IS NULL OR trim(id) = '' THEN 'missing id'
       WHEN coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL THEN 'bad lastmodifieddate'
       WHEN coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL THEN 'bad etlinserttime' END AS reason
FROM object_case
WHERE id IS NULL OR trim(id) = '' OR coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) IS NULL OR coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) IS NULL
