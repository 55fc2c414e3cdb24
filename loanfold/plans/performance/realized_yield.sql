-- The logarithm of the factor is found by halving an interval.
WITH RECURSIVE kept AS (
    SELECT * FROM loan_months
    WHERE upb IS NOT NULL AND cur_rate IS NOT NULL
    QUALIFY n <= coalesce(min(n) FILTER (upb = 0) OVER (PARTITION BY batch, ln_id), n)
), receipts AS MATERIALIZED (
    SELECT batch, ln_id, (first(upb) OVER loan)::DOUBLE AS invested,
        (n - first(n) OVER loan) / 12 AS years,
        greatest(0, lag(upb::DOUBLE) OVER loan
            * (1 + lag(cur_rate::DOUBLE) OVER loan / 1200 * (n - lag(n) OVER loan))
            + coalesce(fcl_loss, 0) - if(lead(n) OVER loan IS NULL, 0, upb)) AS amount
    FROM kept
    WINDOW loan AS (PARTITION BY batch, ln_id ORDER BY n)
), guesses AS (
    SELECT batch, ln_id, invested, sum(amount) AS received, 0::DOUBLE AS rate, 256::DOUBLE AS step
    FROM receipts GROUP BY batch, ln_id, invested HAVING count(*) >= 2
    UNION ALL
    SELECT batch, ln_id, invested, received,
        rate + step * sign(sum(amount * exp(least(-rate * years, 600))) - invested), step / 2
    FROM guesses JOIN receipts USING (batch, ln_id, invested)
    WHERE step > 1e-13
    GROUP BY batch, ln_id, invested, received, rate, step
)
SELECT batch, ln_id, invested, received, if(received > 0, exp(rate), NULL) AS annual_factor
FROM guesses
WHERE step <= 1e-13
