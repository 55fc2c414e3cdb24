WITH loans AS (
    SELECT batch, ln_id, list_sort(
        list(struct_pack(month, mod_c_loss, step_mod, mod_t_loss))
        FILTER (mod_t_loss != 0 OR mod_c_loss != 0 OR step_mod = 'Y')
    ) AS events
    FROM cleaned_monthly
    GROUP BY ALL
)
SELECT batch, ln_id, coalesce(events[-1].mod_t_loss, 0) AS mod_t_loss,
    [{'mod_month': e.month, 'mod_c_loss': e.mod_c_loss, 'step_mod': e.step_mod}
        FOR e IN coalesce(events, [])] AS mod
FROM loans
