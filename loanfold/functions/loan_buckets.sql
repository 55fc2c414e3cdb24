-- The sum of the places of the bits set in bytes 5 to 12 of each id, modulo 20.
WITH bits AS (
    SELECT ln_id, unnest(range(64)) AS place FROM (SELECT DISTINCT ln_id FROM static_rows)
), bytes AS (
    SELECT *, ('0x0' || substr(hex(encode(ln_id)), 9 + 2 * (place // 8), 2))::INT AS octet FROM bits
)
SELECT ln_id, (sum(place * ((octet >> (place % 8)) & 1)) % 20)::INT AS bucket FROM bytes
GROUP BY ALL
