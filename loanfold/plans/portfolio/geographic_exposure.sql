WITH kept AS (
    SELECT state, msa_d, latest.upb, latest.e_ltv FROM loan_outcomes
    WHERE latest.zb = '00' AND latest.upb > 0
), levels AS (
    SELECT unnest([state, state, 'ALL']) AS state, unnest([msa_d, 'ALL', 'ALL']) AS msa_d, upb,
        e_ltv
    FROM kept
)
SELECT state, msa_d, count(*) AS loans, sum(upb) AS upb_total,
    sum(if(e_ltv > 100, upb, 0)) AS underwater_upb,
    sum(upb) / (SELECT sum(upb) FROM kept) AS book_share
FROM levels
GROUP BY state, msa_d
