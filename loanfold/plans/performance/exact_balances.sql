-- The sorted balances of each month, from which the sketches pick.
SELECT month, list(upb ORDER BY upb) AS balances
FROM monthly_rows
WHERE source = 'raw' AND form = 'checked' AND month IS NOT NULL AND upb > 0
GROUP BY month
