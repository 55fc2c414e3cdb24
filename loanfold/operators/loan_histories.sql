-- Each loan's monthly rows as one sorted list.
SELECT batch, ln_id, list_sort(list(struct_pack(
    month, upb, dq, reo, age, r_term_lgl, mod, zb, cur_rate, defrl, pay_pl, dq_dis, int_upb,
    accr_int, e_ltv, bap
))) AS entries
FROM cleaned_monthly
GROUP BY ALL
