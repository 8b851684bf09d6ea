-- The leading sector per country: a struct minimum orders by amount
-- (descending, NULL last), then by sector name.
SELECT country_code, best.main_sector, best.raised_amount_usd, best.raised_amount_usd_million
FROM (
  SELECT country_code,
         min(named_struct(
           'no_amount', raised_amount_usd IS NULL, 'neg_amount', -raised_amount_usd,
           'main_sector', main_sector, 'raised_amount_usd', raised_amount_usd,
           'raised_amount_usd_million', raised_amount_usd_million)) AS best
  FROM {prefix}sector_analysis
  GROUP BY country_code
)
