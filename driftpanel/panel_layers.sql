-- Every layer of the county access panel as DuckDB common table expressions over the four
-- input tables (release_files, extract_lines, measure_map, area_codes). Queries append their
-- own SELECT. It restates the rules independently of the Spark code and serves as its test.
WITH
files AS (
    SELECT *, lower(category) AS cat,
           row_number() OVER (PARTITION BY release_label, lower(category)
                              ORDER BY delivered_at DESC, file_id DESC) AS newest
    FROM release_files
),
line_counts AS (
    SELECT file_id, count(*) AS n FROM extract_lines GROUP BY file_id
),
manifest AS (
    SELECT f.release_label, f.cat AS category, f.file_id,
           CASE WHEN f.header_line IS NULL THEN 'missing'
                WHEN NOT list_contains(list_transform(string_split(f.header_line, ','), lambda x: lower(trim(x))), 'fips_st_cnty') THEN 'no_key'
                WHEN coalesce(c.n, 0) = 0 THEN 'empty'
                ELSE 'ok' END AS status,
           CAST(CASE WHEN f.header_line IS NOT NULL THEN len(string_split(f.header_line, ',')) END AS INTEGER) AS header_width,
           CAST(coalesce(c.n, 0) AS BIGINT) AS line_count,
           f.year_suffixes, f.header_line
    FROM files f LEFT JOIN line_counts c USING (file_id)
    WHERE f.newest = 1
),
manifest_usable AS (
    SELECT *, bool_or(status = 'ok') OVER (PARTITION BY release_label) AS release_usable FROM manifest
),
usable AS (
    SELECT * FROM manifest_usable WHERE status = 'ok'
),
header_split AS (
    SELECT file_id, unnest(generate_series(1, len(string_split(header_line, ',')))) AS pos,
           unnest(string_split(header_line, ',')) AS header
    FROM usable
),
header_names AS (
    SELECT file_id, pos, header, lower(trim(header)) AS name
    FROM header_split
    QUALIFY row_number() OVER (PARTITION BY file_id, header ORDER BY pos) = 1
),
wanted AS (
    SELECT file_id, release_label, category, year_suffixes, 'fips_st_cnty' AS field, 'fips_st_cnty' AS canonical_name, 'key' AS kind
    FROM usable
    UNION ALL
    SELECT u.file_id, u.release_label, u.category, u.year_suffixes, g.field, g.field, 'geography'
    FROM usable u JOIN (VALUES ('st_name'), ('st_name_abbrev'), ('cnty_name'), ('fips_st'), ('fips_cnty')) g(field) ON u.category = 'hp'
    UNION ALL
    SELECT u.file_id, u.release_label, u.category, u.year_suffixes, m.base_name, m.canonical_name, 'measure'
    FROM usable u JOIN measure_map m ON lower(m.category) = u.category
),
candidates AS (
    SELECT file_id, field, 0 AS priority, field AS candidate, CAST(NULL AS VARCHAR) AS suffix FROM wanted WHERE kind <> 'measure'
    UNION ALL
    SELECT file_id, field, priority, field || '_' || year_suffixes[priority], year_suffixes[priority]
    FROM (SELECT file_id, field, year_suffixes, unnest(generate_series(1, len(year_suffixes))) AS priority FROM wanted WHERE kind = 'measure')
),
matches AS (
    SELECT c.file_id, c.field, c.priority, c.suffix, n.pos, n.header
    FROM candidates c JOIN header_names n ON n.file_id = c.file_id AND n.name = c.candidate
),
best AS (
    SELECT file_id, field, priority, suffix, pos, header
    FROM matches
    QUALIFY row_number() OVER (PARTITION BY file_id, field ORDER BY priority, pos DESC) = 1
),
resolution AS (
    SELECT w.file_id, w.release_label, w.category, w.field, w.canonical_name,
           CAST(b.pos AS INTEGER) AS header_position, b.header, b.suffix, w.kind, w.year_suffixes
    FROM wanted w LEFT JOIN best b USING (file_id, field)
),
split_lines AS (
    SELECT l.file_id, l.line_id, l.line, u.release_label, u.category,
           regexp_extract_all(',' || l.line, ',((?:[^,"]|"[^"]*")*(?:"[^"]*)?)', 1) AS fields
    FROM extract_lines l JOIN usable u USING (file_id)
),
raw_cells AS (
    SELECT s.file_id, s.line_id, s.release_label, s.category, r.field, r.canonical_name, r.kind,
           CASE WHEN r.header_position <= len(s.fields) THEN s.fields[r.header_position] END AS raw
    FROM split_lines s JOIN resolution r ON r.file_id = s.file_id AND r.header_position IS NOT NULL
),
cells AS (
    SELECT *,
           CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
                THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END AS cell,
           trim(CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
                     THEN replace(substr(raw, 2, length(raw) - 2), '""', '"') ELSE raw END,
                ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760)
                || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
                || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS stripped
    FROM raw_cells
),
measure_cells AS (
    SELECT file_id, line_id, canonical_name,
           CASE WHEN regexp_full_match(stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(stripped AS DECIMAL(38,9)) END AS value
    FROM cells WHERE kind = 'measure'
),
line_values AS (
    SELECT file_id, line_id, release_label, category,
           max(cell) FILTER (WHERE kind = 'key') AS raw_key,
           max(CASE WHEN stripped = '' THEN NULL WHEN length(stripped) < 5 THEN lpad(stripped, 5, '0') ELSE stripped END)
               FILTER (WHERE kind = 'key') AS fips_st_cnty,
           max(nullif(stripped, '')) FILTER (WHERE field = 'st_name') AS st_name,
           max(nullif(stripped, '')) FILTER (WHERE field = 'st_name_abbrev') AS st_name_abbrev,
           max(nullif(stripped, '')) FILTER (WHERE field = 'cnty_name') AS cnty_name,
           max(nullif(stripped, '')) FILTER (WHERE field = 'fips_st') AS fips_st,
           max(nullif(stripped, '')) FILTER (WHERE field = 'fips_cnty') AS fips_cnty,
           map_from_entries(list({'k': canonical_name,
                                  'v': CASE WHEN regexp_full_match(stripped, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                            THEN TRY_CAST(stripped AS DECIMAL(38,9)) END}) FILTER (WHERE kind = 'measure')) AS measures
    FROM cells
    GROUP BY ALL
),
all_lines AS (
    SELECT s.file_id, s.line_id, s.release_label, s.category, v.raw_key, v.fips_st_cnty,
           v.st_name, v.st_name_abbrev, v.cnty_name, v.fips_st, v.fips_cnty, coalesce(v.measures, MAP {}) AS measures
    FROM split_lines s LEFT JOIN line_values v USING (file_id, line_id)
),
hp AS (SELECT * FROM all_lines WHERE category = 'hp'),
hf AS (SELECT * FROM all_lines WHERE category = 'hf'),
pop AS (SELECT * FROM all_lines WHERE category = 'pop'),
paired AS (
    SELECT coalesce(hp.release_label, hf.release_label, pop.release_label) AS release_label,
           coalesce(hp.fips_st_cnty, hf.fips_st_cnty, pop.fips_st_cnty) AS fips_st_cnty,
           hp.line_id AS hp_line_id, hf.line_id AS hf_line_id, pop.line_id AS pop_line_id,
           hp.st_name, hp.st_name_abbrev, hp.cnty_name, hp.fips_st, hp.fips_cnty,
           hp.measures AS hp_m, hf.measures AS hf_m, pop.measures AS pop_m
    FROM hp
    FULL OUTER JOIN hf ON hp.release_label = hf.release_label AND hp.fips_st_cnty = hf.fips_st_cnty
    FULL OUTER JOIN pop ON coalesce(hp.release_label, hf.release_label) = pop.release_label
                       AND coalesce(hp.fips_st_cnty, hf.fips_st_cnty) = pop.fips_st_cnty
),
raw_release AS (
    SELECT fips_st_cnty, st_name, st_name_abbrev, cnty_name, fips_st, fips_cnty,
           CAST(hf_m['community_health_centers'] AS DECIMAL(38,9)) AS community_health_centers,
           CAST(hf_m['critical_access_hospitals'] AS DECIMAL(38,9)) AS critical_access_hospitals,
           CAST(hp_m['dentists_private_practice'] AS DECIMAL(38,9)) AS dentists_private_practice,
           CAST(hf_m['fqhcs'] AS DECIMAL(38,9)) AS fqhcs,
           CAST(hf_m['hospital_beds'] AS DECIMAL(38,9)) AS hospital_beds,
           CAST(pop_m['median_household_income'] AS DECIMAL(38,9)) AS median_household_income,
           CAST(hp_m['nurse_practitioners'] AS DECIMAL(38,9)) AS nurse_practitioners,
           CAST(pop_m['pct_below_poverty'] AS DECIMAL(38,9)) AS pct_below_poverty,
           CAST(pop_m['pct_uninsured_under65'] AS DECIMAL(38,9)) AS pct_uninsured_under65,
           CAST(hp_m['physician_assistants'] AS DECIMAL(38,9)) AS physician_assistants,
           CAST(pop_m['population'] AS DECIMAL(38,9)) AS population,
           CAST(pop_m['population_65plus'] AS DECIMAL(38,9)) AS population_65plus,
           CAST(hp_m['primary_care_dos'] AS DECIMAL(38,9)) AS primary_care_dos,
           CAST(hp_m['primary_care_mds'] AS DECIMAL(38,9)) AS primary_care_mds,
           CAST(hp_m['psychiatrists'] AS DECIMAL(38,9)) AS psychiatrists,
           CAST(hf_m['rural_health_clinics'] AS DECIMAL(38,9)) AS rural_health_clinics,
           CAST(hf_m['short_term_gen_hospitals'] AS DECIMAL(38,9)) AS short_term_gen_hospitals,
           CAST(pop_m['unemployment_rate'] AS DECIMAL(38,9)) AS unemployment_rate,
           release_label AS release_year
    FROM paired
),
counties AS (
    SELECT county_fips_code AS code, area_name AS county_name, state_fips_code
    FROM area_codes WHERE summary_level = '050'
),
totals AS (
    SELECT r.*,
           CAST(coalesce(primary_care_mds, 0) + coalesce(primary_care_dos, 0)
                + coalesce(nurse_practitioners, 0) + coalesce(physician_assistants, 0) AS DECIMAL(38,9)) AS total_primary_care_providers,
           CAST(population * 1000000000 AS HUGEINT) AS p_units
    FROM raw_release r
),
units AS (
    SELECT *, CAST(total_primary_care_providers * 1000000000 AS HUGEINT) AS n_units FROM totals
),
rated AS (
    SELECT *,
           CASE WHEN population > 0 THEN
               CAST(CAST(sign(n_units) * (((2 * abs(n_units) * 1000000000 + p_units) // (2 * p_units) + 500) // 1000) AS DECIMAL(38,0))
                    * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(19,2))
           END AS primary_care_providers_per_10k
    FROM units
),
fact AS (
    SELECT r.fips_st_cnty, c.county_name, c.state_fips_code, r.release_year,
           r.primary_care_mds, r.primary_care_dos, r.nurse_practitioners, r.physician_assistants,
           r.total_primary_care_providers, r.fqhcs, r.community_health_centers, r.rural_health_clinics,
           r.critical_access_hospitals, r.population, r.population_65plus, r.pct_below_poverty,
           r.pct_uninsured_under65, r.unemployment_rate, r.median_household_income,
           r.primary_care_providers_per_10k,
           r.dentists_private_practice, r.psychiatrists, r.hospital_beds, r.short_term_gen_hospitals
    FROM rated r
    LEFT JOIN counties c
      ON CASE WHEN length(r.fips_st_cnty) < 5 THEN lpad(r.fips_st_cnty, 5, '0') ELSE r.fips_st_cnty END = c.code
)
