WITH events AS (
    SELECT batch, ln_id, month, fcl_pro_net, fcl_pro_mi, fcl_pro_mw, fcl_exp, fcl_l_exp, fcl_p_exp,
        fcl_taxes, fcl_m_exp, fcl_loss
    FROM cleaned_monthly
    WHERE fcl_loss != 0 OR fcl_exp != 0 OR fcl_pro_net::DOUBLE + fcl_pro_mi + fcl_pro_mw != 0
), latest AS (
    SELECT unnest(max(events)) FROM events GROUP BY batch, ln_id
)
SELECT batch, ln_id, coalesce(month, DATE '1970-01-01') AS fcl_month, coalesce(COLUMNS('fcl_.*'), 0)
FROM (SELECT DISTINCT batch, ln_id FROM cleaned_monthly) LEFT JOIN latest USING (batch, ln_id)
