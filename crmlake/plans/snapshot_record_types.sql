-- Current state per raw id of object_recordtype: typed, newest version first.
WITH snapshot_record_types_typed AS (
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
)
SELECT * FROM snapshot_record_types
