WITH starts AS (
    SELECT batch, ln_id, n AS began, bap, (dq_dis = 'Y') IS TRUE AS disaster
    FROM loan_months
    ANTI JOIN (SELECT batch, ln_id, n + 1 AS n, bap FROM loan_months) USING (batch, ln_id, n, bap)
    WHERE bap IN ('F', 'R', 'T')
), episodes AS (
    SELECT starts.bap, disaster, coalesce(
        arg_min(status, n) FILTER (zb != '00'),
        max(if(status IN ('current', 'unknown'), status, 'delinquent')) FILTER (n = began + 12),
        'unknown') AS outcome
    FROM starts JOIN loan_months USING (batch, ln_id)
    WHERE n BETWEEN began AND began + 12
    GROUP BY batch, ln_id, began, starts.bap, disaster
)
SELECT bap, disaster, outcome, count(*) AS episodes,
    count(*) / sum(count(*)) OVER (PARTITION BY bap, disaster) AS share
FROM episodes
GROUP BY bap, disaster, outcome
