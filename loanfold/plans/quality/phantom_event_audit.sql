WITH events AS (
    SELECT
        row_no, form, batch, ln_id, month,
        unnest(['foreclosure', 'modification']) AS event_kind,
        unnest([
            fcl_loss != 0 OR fcl_exp != 0
                OR coalesce(fcl_pro_net, 0)::DOUBLE + coalesce(fcl_pro_mi, 0)
                    + coalesce(fcl_pro_mw, 0) != 0,
            mod_t_loss != 0 OR mod_c_loss != 0 OR step_mod = 'Y'
        ]) IS TRUE AS happened
    FROM monthly_rows
    WHERE source = 'raw'
)
SELECT
    stored.batch, stored.ln_id, event_kind,
    count(*) FILTER (NOT truly.happened) AS phantom_rows,
    count(*) FILTER (truly.happened) AS real_rows,
    max(stored.month) AS last_month,
    max(stored.month) FILTER (truly.happened) AS last_real_month
FROM events stored JOIN events truly USING (row_no, event_kind)
WHERE stored.form = 'cleaned' AND truly.form = 'checked' AND stored.happened
GROUP BY ALL
HAVING phantom_rows > 0
