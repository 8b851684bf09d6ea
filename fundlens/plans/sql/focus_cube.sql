-- The cube's cells of the chosen type in the three leading countries.
SELECT cube.*
FROM {prefix}funding_cube AS cube
LEFT SEMI JOIN {prefix}chosen_type AS chosen ON chosen.funding_round_type = cube.funding_round_type
LEFT SEMI JOIN (
  SELECT country_code FROM {prefix}top_countries ORDER BY raised_amount_usd DESC NULLS LAST, country_code LIMIT 3
) AS leading ON leading.country_code = cube.country_code
