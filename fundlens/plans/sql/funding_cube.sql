-- One row per round type, country and sector. Rounds are summed up per company
-- first, so a company with a large share of all rounds joins as a few rows.
-- lead_round orders the largest round first and names its company.
WITH funded AS (
  SELECT company_permalink, funding_round_type, count(*) AS lines, count(raised_amount_usd) AS paid,
         sum(raised_amount_usd) AS total, max(raised_amount_usd) AS largest
  FROM {prefix}clean_investments
  GROUP BY ALL
)
SELECT funding_round_type, country_code, main_sector, sum(lines) AS lines, sum(paid) AS paid, sum(total) AS total,
       min(struct(largest IS NULL AS unknown, -largest AS minus_amount, company_permalink AS company)) AS lead_round
FROM funded JOIN {prefix}company_sectors ON permalink = company_permalink
GROUP BY funding_round_type, country_code, main_sector
