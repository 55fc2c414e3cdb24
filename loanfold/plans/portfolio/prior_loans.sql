-- Each loan that has a prior, with that loan's terms.
SELECT loan.batch, loan.ln_id, arg_min(other, other.batch) AS prior
FROM loan_terms loan JOIN loan_terms other ON other.ln_id = loan.pre_harp_ln_id
WHERE loan.pre_harp_ln_id != '' AND (other.batch, other.ln_id) != (loan.batch, loan.ln_id)
GROUP BY ALL
