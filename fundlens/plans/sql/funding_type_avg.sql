-- Averages from the cube's sums; a type without any amount has none.
SELECT funding_round_type, average AS avg_raised_amount_usd, average / 1e6D AS avg_raised_amount_usd_million
FROM (SELECT funding_round_type, try_divide(sum(total), sum(paid)) AS average FROM {prefix}funding_cube GROUP BY ALL)
