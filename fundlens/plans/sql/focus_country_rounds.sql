SELECT * FROM {prefix}chosen_rounds
WHERE country_code IN (
  SELECT country_code FROM {prefix}top_countries
  ORDER BY raised_amount_usd DESC NULLS LAST, country_code ASC
  LIMIT 3)
