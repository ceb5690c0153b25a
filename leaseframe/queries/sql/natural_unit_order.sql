WITH split AS (
    SELECT *, regexp_extract_all(name, '[0-9]+|[^0-9]+') AS runs, max(length(name)) OVER ()::INT AS width
    FROM placed_units
),
padded AS (
    SELECT *, array_to_string([if(run SIMILAR TO '[0-9]+', lpad(run, width, '0'), run) FOR run IN runs], '') AS text
    FROM split
)
SELECT id AS unit_id, company_relation_id, name AS unit_name,
    row_number() OVER (PARTITION BY company_relation_id ORDER BY name IS NULL, coalesce(text, ''), id) AS sort_position
FROM padded
