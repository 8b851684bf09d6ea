-- Each cell of the leading countries is one sector already.
SELECT country_code, main_sector, lines AS investment_count,
       total AS raised_amount_usd, total / 1e6D AS raised_amount_usd_million
FROM {prefix}focus_cube
