-- Share of cases still open per main reason and day; open cases count up to the day they were last seen.
WITH typed AS (
  SELECT id, main_reason__c AS main_reason,
    coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS created,
    coalesce(timezone('UTC', try_strptime(trim(closeddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(closeddate), '%Y-%m-%d %H:%M:%S')) AS closed_at,
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS modified,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS loaded
  FROM object_case
),
cases AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST, loaded DESC NULLS LAST) = 1
),
known AS (
  SELECT main_reason, coalesce(closed_at < TIMESTAMP '2025-01-01', false) AS closes,
    CAST(floor((epoch_us(CASE WHEN coalesce(closed_at < TIMESTAMP '2025-01-01', false) THEN closed_at ELSE TIMESTAMP '2025-01-01' END) - epoch_us(created)) / 86400000000) AS INTEGER) AS day
  FROM cases WHERE created < TIMESTAMP '2025-01-01' AND NOT coalesce(closed_at < created, false)
),
days AS (
  SELECT d.main_reason, d.day, count(*) AS at_risk, count(*) FILTER (k.closes AND k.day = d.day) AS closed
  FROM (SELECT DISTINCT main_reason, day FROM known WHERE closes) d
  JOIN known k ON k.main_reason IS NOT DISTINCT FROM d.main_reason AND k.day >= d.day
  GROUP BY d.main_reason, d.day
)
SELECT main_reason, day, at_risk, closed,
  product(1 - closed / at_risk) OVER (PARTITION BY main_reason ORDER BY day) AS share_open
FROM days
