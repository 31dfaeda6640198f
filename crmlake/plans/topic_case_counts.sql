-- Distinct live-tagged cases per topic.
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
live AS (SELECT * FROM snapshot_topic_assignments WHERE isdeleted IS NOT TRUE AND upper(trim(entitytype)) = 'CASE')
SELECT t.id AS topic_id, t.name AS topic_name, (SELECT count(DISTINCT l.entityid) FROM live l WHERE l.topicid = t.id) AS cases
FROM snapshot_topics t
