WITH banded AS (
    SELECT defaulted, opb, if(fico = -1, 'unknown', (fico // 20 * 20)::VARCHAR) AS f,
        if(ltv = -1, 'unknown', ((ltv + 9) // 10 * 10)::VARCHAR) AS l
    FROM loan_outcomes
), levels AS (
    SELECT *, unnest([f, f, 'ALL', 'ALL']) AS fico_band, unnest([l, 'ALL', l, 'ALL']) AS ltv_band
    FROM banded
)
SELECT fico_band, ltv_band, count(*) AS loans, count(*) FILTER (defaulted) AS defaults,
    defaults / loans AS default_rate, sum(if(opb = -1, 0, opb)) AS opb_total
FROM levels
GROUP BY fico_band, ltv_band
