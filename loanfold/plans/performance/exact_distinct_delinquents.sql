-- The true figures that the sketches estimate.
WITH reported AS (
    SELECT * FROM monthly_rows WHERE source = 'raw' AND form = 'checked' AND month IS NOT NULL
), counted AS (
    SELECT [batch, ln_id] AS loan, (month + to_months(unnest(range(12))::INT))::DATE AS month
    FROM reported WHERE dq >= 1 OR reo = 'Y'
)
SELECT month, count(loan) AS delinquent_rows, count(DISTINCT loan) AS loans
FROM (SELECT DISTINCT month FROM reported) LEFT JOIN counted USING (month)
GROUP BY month
