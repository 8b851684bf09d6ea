-- The cube keeps the largest single round of each cell.
SELECT country_code, main_sector, lead_round.company AS company_permalink,
       -lead_round.minus_amount AS raised_amount_usd
FROM {prefix}focus_cube
