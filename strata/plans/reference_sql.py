"""Plain SQL statements of what some queries return, over the tables registered as views.

They are an independent statement of each result (written as set SQL, not
derived from the DataFrame code) and are used by the tests to check the
queries. Strings compare byte-wise and NULLs sort first, as in the queries.
"""

# Current page per store key: latest fetched_at, then highest fetch_id; null html as ''.
LATEST_PAGE_PER_KEY = """
SELECT page_key, fetch_id, url, coalesce(html, '') AS html, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY page_key ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM site_pages
) WHERE rn = 1
"""

# Attempts whose error text holds '429'.
RATE_LIMITED_ATTEMPTS = """
SELECT DISTINCT attempt_id, coalesce(contains(error, '429'), false) AS rate_limited
FROM fetch_attempts
"""

# Outcome, backoff and final-attempt flag of every attempt.
ATTEMPT_OUTCOMES = """
WITH a AS (SELECT DISTINCT * FROM fetch_attempts),
ra AS (
  SELECT *, trim(retry_after) AS ra_text FROM a
),
labelled AS (
  SELECT attempt_id, url, attempt, status, "at",
    CASE
      WHEN status IS NULL OR status IN (429, 500, 502, 503, 504) THEN
        CASE WHEN attempt < 10 THEN 'retry' ELSE 'failed' END
      WHEN status < 400 THEN 'ok'
      ELSE 'failed'
    END AS outcome,
    CASE WHEN regexp_full_match(coalesce(ra_text, ''), '[0-9]+') THEN CAST(ra_text AS DOUBLE)
         WHEN ra_text IS NOT NULL AND ra_text <> '' AND try_strptime(ra_text, '%a, %d %b %Y %H:%M:%S GMT') IS NOT NULL
           THEN greatest(0.0, epoch(try_strptime(ra_text, '%a, %d %b %Y %H:%M:%S GMT')) - epoch("at"))
    END AS ra_s
  FROM ra
),
finals AS (
  SELECT url, arg_max(attempt_id, ("at", attempt, attempt_id)) AS final_id FROM a GROUP BY url
)
SELECT l.attempt_id, l.url, l.attempt, l.outcome,
  CASE WHEN l.outcome = 'retry' THEN
    CASE WHEN l.status = 429 AND l.ra_s IS NOT NULL THEN l.ra_s
         ELSE least(120.0, 2.0 * pow(2.0, l.attempt)) END
  END AS delay_s,
  l.attempt_id = f.final_id AS is_final
FROM labelled l JOIN finals f USING (url)
"""

# Alliances ranked by name (byte order).
ALLIANCES_BY_NAME = """
SELECT id_alliance, alliance_name, CAST(row_number() OVER (ORDER BY alliance_name, id_alliance) AS INTEGER) AS pos
FROM alliances
"""

# Queue rows without a raw id linked to the lowest raw person with the same alliance and link.
QUEUE_RAW_ID_BACKFILL = """
SELECT q.id, coalesce(q.raw_id, (
  SELECT min(r.id) FROM raw_persons r
  WHERE r.id_alliance = q.id_alliance AND r.person_link = q.person_link
)) AS raw_id
FROM retry_persons q
"""

# Null country ids of raw persons filled from the lowest matching country of the alliance.
PERSON_COUNTRY_BACKFILL = """
WITH found AS (
  SELECT p.id, p.country_id,
    CASE WHEN p.country_link IS NOT NULL THEN
      (SELECT min(c.id) FROM raw_countries c WHERE c.id_alliance = p.id_alliance AND c.link = p.country_link)
    ELSE
      (SELECT min(c.id) FROM raw_countries c WHERE c.id_alliance = p.id_alliance AND c.country_name = p.country_name)
    END AS match_id
  FROM raw_persons p
)
SELECT id, coalesce(country_id, match_id) AS country_id, (country_id IS NULL AND match_id IS NOT NULL) AS filled
FROM found
"""

# The oldest 500 queue rows with the alliance name from the row, else from its raw row.
OLDEST_QUEUE_BATCH = """
WITH head AS (SELECT * FROM retry_persons ORDER BY id LIMIT 500)
SELECT h.id, h.raw_id, h.country_id, h.id_alliance, h.country_name, h.person_name, h.person_link, h.payload,
  h.last_error, h.retry_count, coalesce(a1.alliance_name, a2.alliance_name) AS alliance_name,
  CAST(row_number() OVER (ORDER BY h.id) AS INTEGER) AS batch_pos
FROM head h
LEFT JOIN alliances a1 ON a1.id_alliance = h.id_alliance
LEFT JOIN raw_persons r ON r.id = h.raw_id
LEFT JOIN alliances a2 ON a2.id_alliance = r.id_alliance
"""

# Total deaths of stored countries: stated total, else military + civilian.
COUNTRY_TOTAL_DEATHS = """
WITH d AS (
  SELECT id,
    TRY_CAST(json_extract(CASE WHEN payload IS NULL OR payload = '' THEN '{}' ELSE payload END,
                          '$.details.total_deaths') AS BIGINT) AS total,
    TRY_CAST(json_extract(CASE WHEN payload IS NULL OR payload = '' THEN '{}' ELSE payload END,
                          '$.details.millitary_deaths') AS BIGINT) AS mil,
    TRY_CAST(json_extract(CASE WHEN payload IS NULL OR payload = '' THEN '{}' ELSE payload END,
                          '$.details.civillian_deaths') AS BIGINT) AS civ
  FROM raw_countries
)
SELECT id, coalesce(total, mil + civ) AS total FROM d
"""

# The run log from start and finish events.
RUN_LOG_FROM_EVENTS = """
WITH ev AS (SELECT * FROM run_events),
starts AS (
  SELECT run_id, arg_min("at", ("at", event_id)) AS started_at, arg_min(event_id, ("at", event_id)) AS start_event,
         arg_min(pipeline_type, ("at", event_id)) AS pipeline_type
  FROM ev WHERE event = 'start' GROUP BY run_id
),
nexts AS (
  SELECT run_id, lead(started_at) OVER (ORDER BY started_at, start_event) AS next_start FROM starts
),
fin AS (
  SELECT s.run_id, arg_max(e."at", (e."at", e.event_id)) AS f_at, arg_max_null(e.status, (e."at", e.event_id)) AS f_status,
         count(*) AS n
  FROM starts s JOIN ev e ON e.run_id = s.run_id AND e.event = 'finish'
    AND (e."at", e.event_id) > (s.started_at, s.start_event)
  GROUP BY s.run_id
)
SELECT s.run_id,
  CASE WHEN trim(s.pipeline_type) IS NULL OR trim(s.pipeline_type) = '' THEN 'unknown' ELSE trim(s.pipeline_type) END
    AS pipeline_type,
  s.started_at,
  CASE WHEN f.n > 0 THEN f.f_at ELSE n.next_start END AS finished_at,
  CASE WHEN f.n > 0 THEN
         CASE WHEN lower(trim(f.f_status)) IN ('completed', 'failed', 'aborted') THEN lower(trim(f.f_status))
              ELSE 'completed' END
       WHEN n.next_start IS NOT NULL THEN 'aborted'
       ELSE 'running' END AS status
FROM starts s JOIN nexts n USING (run_id) LEFT JOIN fin f USING (run_id)
"""

#: Totals of the clean layers per alliance, countries stored twice counted once.
ALLIANCE_TOTALS = """
WITH once AS (
  SELECT * FROM silver_countries QUALIFY row_number() OVER (PARTITION BY id_alliance, country_name, link ORDER BY id) = 1
)
SELECT a.id_alliance, a.alliance_name,
  (SELECT count(*) FROM once c WHERE c.id_alliance = a.id_alliance) AS countries,
  (SELECT sum(population)::BIGINT FROM once c WHERE c.id_alliance = a.id_alliance) AS population,
  (SELECT sum(military_deaths)::BIGINT FROM once c WHERE c.id_alliance = a.id_alliance) AS military_deaths,
  (SELECT sum(civilian_deaths)::BIGINT FROM once c WHERE c.id_alliance = a.id_alliance) AS civilian_deaths,
  (SELECT sum(total_deaths)::BIGINT FROM once c WHERE c.id_alliance = a.id_alliance) AS total_deaths,
  (SELECT sum(total_deaths)::DOUBLE / sum(population) FROM once c
   WHERE c.id_alliance = a.id_alliance AND total_deaths IS NOT NULL AND population > 0) AS death_rate,
  (SELECT count(DISTINCT nullif(trim(person_link), '')) FROM silver_persons p WHERE p.id_alliance = a.id_alliance) AS persons,
  (SELECT count(DISTINCT nullif(trim(weapon_link), '')) FROM silver_weapons w WHERE w.id_alliance = a.id_alliance) AS weapons
FROM alliances a
"""

#: Fetches and text changes of every page of both crawl batches.
PAGE_TEXT_CHANGES = """
WITH fetches AS (
  SELECT DISTINCT page_key, fetch_id, fetched_at, coalesce(html, '') AS body
  FROM (SELECT * FROM site_pages UNION ALL SELECT * FROM site_refetches)
),
marked AS (
  SELECT *, coalesce(body <> lag(body) OVER (PARTITION BY page_key ORDER BY fetched_at, fetch_id), false) AS changed
  FROM fetches
)
SELECT page_key, count(*) AS fetches, count(*) FILTER (changed) AS changes, min(fetched_at) AS first_fetched_at,
  max(fetched_at) AS last_fetched_at, max(fetched_at) FILTER (changed) AS last_changed_at
FROM marked GROUP BY page_key
"""

#: Stored clean countries of one alliance by name.
COUNTRIES_OF_IRON_COMPACT = """
SELECT c.* EXCLUDE (created_at), a.alliance_name,
  row_number() OVER (ORDER BY c.country_name NULLS FIRST, c.id)::INTEGER AS rank
FROM silver_countries c JOIN alliances a USING (id_alliance) WHERE a.alliance_name = 'Iron Compact'
"""

#: Refused first tries by the number of requests in the minute before.
REFUSALS_BY_LOAD = """
WITH tries AS (SELECT DISTINCT attempt_id, "at" AS made, attempt, status FROM fetch_attempts),
loads AS (
  SELECT t.attempt_id, t.status,
    (SELECT count(*) FROM tries b WHERE b.made < t.made AND b.made >= t.made - INTERVAL 60 SECOND) AS load
  FROM tries t WHERE t.attempt = 0
)
SELECT load, count(*) AS first_tries, count(*) FILTER (status = 429) AS rate_limited,
  count(*) FILTER (status = 429) / count(*) AS share
FROM loads GROUP BY load
"""

#: One record per person link, each text from the lowest id that has one.
PERSONS_BY_LINK = """
WITH linked AS (SELECT *, trim(person_link) AS own_link FROM silver_persons WHERE trim(person_link) <> ''),
people AS (
  SELECT own_link AS person_link,
    arg_min(full_name, id) FILTER (trim(full_name) <> '') AS full_name, arg_min(born, id) FILTER (trim(born) <> '') AS born,
    arg_min(died, id) FILTER (trim(died) <> '') AS died, arg_min(category, id) FILTER (trim(category) <> '') AS category,
    arg_min(gender, id) FILTER (trim(gender) <> '') AS gender
  FROM linked GROUP BY own_link
),
dated AS (
  SELECT *, try_strptime(trim(born), '%d %B %Y')::DATE AS birth, try_strptime(trim(died), '%d %B %Y')::DATE AS death FROM people
)
SELECT person_link, full_name, born, died, category, gender,
  CASE WHEN death >= birth THEN date_sub('year', birth, death) END AS age
FROM dated
"""
