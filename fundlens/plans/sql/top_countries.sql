-- The nine countries with the largest sums of the chosen type in the cube.
SELECT country_code, usd AS raised_amount_usd, usd / 1e6D AS raised_amount_usd_million
FROM (
  SELECT country_code, sum(total) AS usd
  FROM {prefix}funding_cube AS cube
  LEFT SEMI JOIN {prefix}chosen_type AS chosen ON chosen.funding_round_type = cube.funding_round_type
  GROUP BY country_code
  HAVING country_code IS NOT NULL
)
ORDER BY usd DESC NULLS LAST, country_code
LIMIT 9
