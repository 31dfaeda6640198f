-- New cases per origin and Amsterdam day against the same weekday of the eight weeks before.
WITH typed AS (
  SELECT id, origin,
    coalesce(timezone('UTC', try_strptime(trim(createddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(createddate), '%Y-%m-%d %H:%M:%S')) AS created,
    coalesce(timezone('UTC', try_strptime(trim(closeddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(closeddate), '%Y-%m-%d %H:%M:%S')) AS closed_at,
    coalesce(timezone('UTC', try_strptime(trim(lastmodifieddate), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(lastmodifieddate), '%Y-%m-%d %H:%M:%S')) AS modified,
    coalesce(timezone('UTC', try_strptime(trim(etlinserttime), '%Y-%m-%dT%H:%M:%S.%g%z')), try_strptime(trim(etlinserttime), '%Y-%m-%d %H:%M:%S')) AS loaded
  FROM object_case
),
cases AS (
  SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified DESC NULLS LAST, loaded DESC NULLS LAST) = 1
),
opened AS (
  SELECT origin, CAST(timezone('Europe/Amsterdam', timezone('UTC', created)) AS DATE) AS day FROM cases WHERE created IS NOT NULL
),
days AS (
  SELECT o.origin, CAST(d.day AS DATE) AS day, (SELECT count(*) FROM opened c WHERE c.origin IS NOT DISTINCT FROM o.origin AND c.day = CAST(d.day AS DATE)) AS cases
  FROM (SELECT DISTINCT origin FROM opened WHERE day BETWEEN DATE '2019-01-01' AND DATE '2024-12-31') o,
    generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY) d(day)
),
past AS (
  SELECT a.origin, a.day, a.cases, list(b.cases) AS numbers, median(b.cases) AS expected
  FROM days a JOIN days b ON a.origin IS NOT DISTINCT FROM b.origin AND b.day < a.day AND b.day >= a.day - 56 AND dayofweek(a.day) = dayofweek(b.day)
  GROUP BY ALL HAVING count(*) = 8
),
spreads AS (
  SELECT origin, day, cases, expected, list_median(list_transform(numbers, lambda n: abs(n - expected))) AS spread FROM past
)
SELECT origin, day, cases, expected, spread, abs(cases - expected) > 3 * greatest(1, 1.4826 * spread) AS unusual FROM spreads
