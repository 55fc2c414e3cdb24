WITH spellings AS (
    SELECT trim(cell, ' ') AS name, count(*) AS uses
    FROM (SELECT unnest([seller, servicer]) AS cell FROM static_raw)
    WHERE name != ''
    GROUP BY ALL
), keyed AS (
    SELECT *, array_to_string(
        [if(c BETWEEN 'A' AND 'Z', lower(c), c) FOR c IN string_split(name, '') IF c NOT IN (',',
            '.')],
        '') AS plain
    FROM spellings
)
SELECT name, trim(regexp_replace(coalesce(plain, ''), ' +', ' ', 'g'), ' ') AS name_key,
    first(name) OVER (PARTITION BY name_key ORDER BY uses DESC, name) AS canonical, uses
FROM keyed
