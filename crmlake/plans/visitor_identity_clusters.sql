-- Connected visitor ids and signed-in user ids, labelled by their smallest visitor id.
WITH RECURSIVE typed_hits AS (
  SELECT * REPLACE (
    TRY_CAST(regexp_extract(trim(visitId), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS visitId,
    TRY_CAST(regexp_extract(trim(visitStartTime), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS visitStartTime,
    TRY_CAST(regexp_extract(trim(hits_hitNumber), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hits_hitNumber,
    TRY_CAST(regexp_extract(trim(totals_hits), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS totals_hits,
    TRY_CAST(regexp_extract(trim(totals_pageviews), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS totals_pageviews,
    TRY_CAST(regexp_extract(trim(totals_timeOnSite), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS totals_timeOnSite,
    TRY_CAST(regexp_extract(trim(hits_eventInfo_eventValue), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hits_eventInfo_eventValue,
    TRY_CAST(regexp_extract(trim(hits_time), '^([+-]?[0-9]+)(\.[0-9]*)?$', 1) AS INTEGER) AS hits_time
  ) FROM web_hits
),
deduped AS (
  SELECT DISTINCT ON (visitId, fullVisitorId, hits_hitNumber) * FROM typed_hits
),
edges AS (SELECT DISTINCT 'v' || fullVisitorId AS a, 'w' || userIdLong AS b FROM deduped WHERE fullVisitorId IS NOT NULL AND userIdLong IS NOT NULL),
nodes AS (SELECT DISTINCT 'v' || fullVisitorId AS n FROM deduped WHERE fullVisitorId IS NOT NULL UNION SELECT b FROM edges),
adj AS (SELECT a AS x, b AS y FROM edges UNION SELECT b, a FROM edges),
reach(n, m) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT r.n, adj.y FROM reach r JOIN adj ON adj.x = r.m
),
label AS (SELECT n, min(m) AS c FROM reach GROUP BY n),
sizes AS (SELECT c, count(*) FILTER (WHERE n LIKE 'v%') AS visitors_in_cluster, count(*) FILTER (WHERE n LIKE 'w%') AS users_in_cluster FROM label GROUP BY c)
SELECT substr(l.n, 2) AS fullVisitorId, substr(l.c, 2) AS cluster_id, s.visitors_in_cluster, s.users_in_cluster
FROM label l JOIN sizes s USING (c) WHERE l.n LIKE 'v%'
