-- Per country the cell with the largest total, and the company of its largest round.
SELECT country_code, best.main_sector, best.lead_round.company AS company_permalink,
       -best.lead_round.minus_amount / 1e6D AS raised_amount_usd_million
FROM (
  SELECT country_code, min(struct(total IS NULL AS unknown, -total AS minus_total, main_sector, lead_round)) AS best
  FROM {prefix}focus_cube
  GROUP BY country_code
)
ORDER BY country_code NULLS LAST
