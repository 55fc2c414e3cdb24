WITH bands AS (
    SELECT vintage, fico, unnest([-1, 0, 620, 660, 700, 740, 780]) AS low,
        unnest([-1, 619, 659, 699, 739, 779, 2147483647]) AS high
    FROM loan_rows
), counts AS (
    SELECT vintage, low, count(*) AS loans, count(*) FILTER (fico BETWEEN low AND high) AS in_band
    FROM bands GROUP BY ALL
), shares AS (
    SELECT *, (in_band + 0.5)::DOUBLE / (loans + 3.5) AS p,
        (sum(in_band) OVER band + 0.5)::DOUBLE / (sum(loans) OVER band + 3.5) AS q
    FROM counts WINDOW band AS (PARTITION BY low)
)
SELECT vintage, loans, sum((p - q) * ln(p / q)) AS psi FROM shares GROUP BY ALL
