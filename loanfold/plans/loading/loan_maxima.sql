SELECT batch, ln_id, max(lp_dt) AS lp_dt, max(defect_dt) AS defect_dt, max(zb_dt) AS zb_dt,
    max(zb_upb) AS zb_upb, max(file_monthly) AS file_monthly
FROM cleaned_monthly
GROUP BY ALL
