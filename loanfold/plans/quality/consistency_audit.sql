WITH findings AS (
    SELECT
        batch, ln_id,
        (cltv < ltv) IS TRUE AS cltv_below_ltv,
        (date_diff('month', fp_dt, mat_dt) + 1 != term) IS TRUE AS bad_maturity,
        count(*) FILTER (age != date_diff('month', fp_dt, month) + 1) AS bad_age,
        count(*) FILTER (abs(upb - (defrl::DOUBLE + int_upb)) > 1) AS bad_split,
        count(*) FILTER (upb::DOUBLE - upb_before > 1 AND mod = 'N') AS balance_rises,
        count(*) FILTER (n > ended) AS after_end
    FROM loan_months
    JOIN loan_terms USING (batch, ln_id)
    LEFT JOIN (SELECT batch, ln_id, n + 1 AS n, upb AS upb_before FROM loan_months)
        USING (batch, ln_id, n)
    LEFT JOIN (SELECT batch, ln_id, min(n) AS ended FROM loan_months WHERE zb != '00' GROUP BY ALL)
        USING (batch, ln_id)
    GROUP BY ALL
)
SELECT * FROM findings
WHERE cltv_below_ltv OR bad_maturity OR bad_age + bad_split + balance_rises + after_end > 0
